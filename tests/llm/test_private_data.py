"""Personal data against plain patterns, and what its context adds.  All data are made up."""

import re

from hypothesis import given, settings, strategies as st

from panelcast.llm import private_data, queries


def luhn(digits: str) -> bool:
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text: str) -> list[tuple]:
    def digits(m):
        return re.sub(r"[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, test) in tests.items() for m in re.finditer(pattern, text) if test(m)]


@settings(max_examples=1500, deadline=None)
@given(st.text("a.@-1", max_size=30) | st.text("0125. -+(", max_size=40) | st.text("4 0", min_size=15, max_size=40))
def test_patterns(text):
    assert private_data.by_pattern(text) == plain(text)


def test_context_and_odd_rows(spark):
    rows = ["é call +1 (269) 555-3296 4524132264652876 now", None, "", "in 2017 there were 31 series", "x@y.org, 10.0.0.1",
            "9" * 100_000, "a@" * 20_000, "1 " * 50_000]
    docs = spark.createDataFrame([(t, 0) for t in rows + rows[:1]], "text string, kind int")
    found = [[tuple(s) for s in r.private] for r in private_data.find_private_data(docs).collect()]
    # The phone pattern runs on into the card number, so that only the context tells them apart.
    assert found[0] == found[-1] == [("card", 25, 41, "context"), ("phone", 7, 24, "context")]
    assert found[1:4] == [[], [], []]
    assert found[4] == [("email", 0, 7, "pattern"), ("ip", 9, 17, "pattern")]
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_runs_of_numbers_of_any_length():
    field = private_data.Field(private_data.EXAMPLES, epochs=20)
    for count in range(55, 135):
        assert all(0 <= a < b <= 2 * count for _, a, b in private_data.by_context("1 " * count, field))


def test_long_contact_list():
    field = private_data.Field(private_data.EXAMPLES)
    entry = "First Last (303) 555-0111 "
    found = private_data.by_context(entry * 500, field)
    assert found == [("phone", at + 11, at + 25) for at in range(0, 500 * len(entry), len(entry))]


def test_query(spark, small_dir):
    found = queries.private_data_findings(spark, small_dir).toPandas()
    assert len(found) == 200 and found.n_phone.sum() > 0
