"""Render made-up fixed-width records for tests."""

from billweave.plans.bill_layout import STANDARD_POSITIONS

WIDTH = 2802


def amount(x):
    """Signed literal amount as the extract writes it: sign, then 11 characters with two decimals."""
    if x is None:
        return ""
    sign = "-" if x < 0 else "+"
    return f"{sign}{abs(x):011.2f}"


def render(fields: dict, width: int = WIDTH) -> str:
    """A space-filled record with each field's text left-aligned at its position."""
    buf = [" "] * width
    for name, text in fields.items():
        start, end = STANDARD_POSITIONS[name]
        text = str(text)[: end - start + 1]
        buf[start - 1 : start - 1 + len(text)] = list(text)
    return "".join(buf)
