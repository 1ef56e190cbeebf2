"""Personal data against regular expressions. All texts and numbers are made up."""

import hashlib
import random
import re
from collections import Counter

from civicflow.llm.personal_data import personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def meets(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return kind == "email" or 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


def by_rules(doc_id, text):
    spans = [(k, m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text or "") if meets(k, m[0])]
    joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    return (doc_id, *(sum(s[0] == k for s in spans) for k in RULES), hashlib.sha256(joined.encode()).hexdigest()), joined


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS row", "2 AS kind", "3 AS mentions", "4 AS spans")


def test_rules_equal_regular_expressions(spark):
    rng = random.Random(3)
    parts = ["1", "2", "34", ".", "@", "+", " ", "-", "(", ")", "a", "b.c", "é", "\n", "/", "4845168114407329", "x@y.zz", "256", "+49 171 5550"]
    rows = [(1, "a@b.c@d.e x@y@z.q é@ex.de"), (2, "1.2.3.4.5.6.7.8 001.02.3.4 1.2.3.456"), (3, "1" * 3_000), (4, None), (5, ""), (None, "a@b.cc"), (6, "@" * 500)]
    rows += [(i + 10, "".join(rng.choice(parts) for _ in range(rng.randrange(40)))) for i in range(2000)]
    rows += rows[:9]
    got = personal_data(table(spark, rows)).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(by_rules(*r)[0] for r in rows)
    for r in got:
        assert set(by_rules(r.doc_id, dict(rows)[r.doc_id])[1].split(",")) <= set(r.spans.split(","))


def test_patterns_find_what_rules_miss(spark):
    """Phone numbers without a country code count behind words that mostly
    precede phone numbers, and nowhere else. So do some behind words that only
    those found first make known."""
    rows = [(i, f"Hello number {i}. Please call me at +1 487 555 {1000 + i} soon.") for i in range(12)]
    rows += [(100 + i, f"Then call me at (487) 555-{2000 + i}, thanks. My mobile is (487) 555-{2000 + i}, too.") for i in range(8)]
    rows += [(200, "my mobile is 487/555-9999"), (201, "order no 487/555-8888"), (202, "the total of 4875557777")]
    rows += [(300 + i, f"the total of +1 487 555 {3000 + i}") for i in range(6)]
    rows += [(400 + i, "the total of all things") for i in range(40)]
    spans = {r.doc_id: r.spans for r in personal_data(table(spark, rows)).collect()}
    assert spans[0] == by_rules(*rows[0])[1]
    text = dict(rows)[100]
    starts = [m.start() for m in re.finditer("487", text)]
    assert spans[100] == ",".join(f"phone:{a}:{a + 13}" for a in starts)
    assert spans[200] == "phone:13:25"
    assert spans[201] == spans[202] == spans[400] == ""


def test_no_personal_data_in_an_empty_table(spark):
    assert personal_data(table(spark, [])).count() == 0
