from billweave.llm import personal_data
from tests.llm.corpus import documents

# invented addresses, numbers and tokens
TEXTS = {
    1: "Write to a.b+c@mail.example.com, or x@y or @z.example.com",
    2: "hosts 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    3: "cards 4111 1111 1111 1111 and 4111 1111 1111 1112",
    4: "call +1 (212) 555-0100 or +12",
    5: 'api token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" ok',
    6: "plain words only",
    7: None,
}


def test_base_spans():
    spans = {i: [(k, t[s:e]) for k, s, e in personal_data.base_spans(t)] for i, t in TEXTS.items() if t}
    assert spans[1] == [("email", "a.b+c@mail.example.com")]
    assert spans[2] == [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans[3] == [("card", "4111 1111 1111 1111")]
    assert spans[4] == [("phone", "+1 (212) 555-0100")]
    assert spans[5] == spans[6] == []


def test_trained_classifier_adds_secrets_and_spares_other_strings(spark):
    rows = list(TEXTS.items())
    rows += [(100 + i, f'set token = "{i:02x}86d081884c7d659a2feaa0c55ad015a3bf4f{i:02x}" now') for i in range(40)]
    rows += [(200 + i, f"see section-{i}-of-the-long-report for more") for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    secrets = {r.doc_id for r in found.collect() if any(s.kind == "secret" for s in r.spans)}
    assert secrets == {5, *range(100, 140)}


def test_a_digit_may_come_late_in_a_secret(spark):
    letters = "abcdefghijKLMNOPqrst" * 4
    rows = [(i, f'set token = "{letters}{i:02x}86d081884c7d659a2feaa0c55ad015a3bf4f" now') for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all([s.kind for s in r.spans] == ["secret"] for r in found)


def test_reliabilities_reward_agreement():
    posterior, accuracy = personal_data.estimate_reliability({(1, 1, -1): 50, (1, 1, 1): 50, (-1, -1, 1): 50, (-1, -1, -1): 50})
    assert posterior[1, 1, -1] > 0.9 > 0.1 > posterior[-1, -1, 1]
    assert accuracy[0] > accuracy[2]


def test_odd_rows(spark):
    docs = documents(spark)
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
