"""Jobs that prepare text corpora for training language models.

Each module holds one operator (general interface, whole outputs) and, at its
end, the report built on it over a table folder. Nothing else in the library
imports this package.
"""
