"""Randomized checks against plain Python versions of the same rules.

Each example set is checked in one Spark job: Hypothesis draws a list of lines.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordcell.operators import pairs as pair_ops
from wordcell.operators import text as text_ops

# Characters chosen to hit every separator rule, plus look-alikes that are not separators.
ALPHABET = list("ab Z9-+.,()") + ["\t", "\n", "\r", "\f", "\x0b", "\xa0", "界", "é", "１"]
lines = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(lines)
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    got = sorted((r.line_id, r.position, r.word) for r in text_ops.tokenize(df).collect())
    want = sorted((i, p, w) for i, t in enumerate(texts) for p, w in enumerate(re.findall(r"[^ \t\n\r\f]+", t)))
    assert got == want


def _python_pair(line):
    fields = re.split(r"[ \t\n\x0b\f\r]", line)
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) != 2:
        return "field_count", None
    vals = []
    for f in fields:
        if not re.fullmatch(r"[+-]?[0-9]+", f, flags=re.ASCII) or not -2**31 <= int(f) < 2**31:
            return "not_integer", None
        vals.append(int(f))
    return None, tuple(vals)


@SLOW
@given(st.lists(st.text(alphabet=list("0123456789 +-\tx.") + ["\x0b", "１"], max_size=14), min_size=1, max_size=40))
def test_pair_rules_match_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    got = {r.line_id: (r.reason, None if r.reason else (r.first, r.second))
           for r in pair_ops.classify_pairs(df).collect()}
    assert got == {i: _python_pair(t) for i, t in enumerate(texts)}
