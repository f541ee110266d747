"""Quality measures against a plain Python count over small texts, and the host verdict."""

import random
import re

from motorstar.llm import quality
from motorstar.llm.common import stored

SCHEMA = "doc_id long, source string, text string, kept string"


def expected(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a b", "a b c a b c", "x x x x x", "  　 é|é\n\né|é\n x", "a b c d a b c\fz"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "# ", "dd\t"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts.append("one two three four five " * 4000)
    rows = [(i, "h", t, "old") for i, t in enumerate(texts)] + [(0, "h", None, "old"), (None, None, "a b", None)]
    got = quality.measured(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.n_words < 5000:
            assert tuple(row[c] for c in quality.MEASURES) == expected(row.text)
        else:
            assert row.n_repeat_words == row.n_words == 20000


def test_minor_failures_count_only_on_a_distrusted_host(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = clean + " #" * 9
    rows = [(i, "bad", noisy, "") for i in range(50)] + [(100 + i, "good", clean, "") for i in range(50)]
    rows += [(200, "good", noisy, ""), (201, "bad", clean, ""), (202, None, noisy, ""), (203, "good", "short", "")]
    out = quality.judged(stored(quality.measured(spark.createDataFrame(rows, SCHEMA)), "test"))
    kept = {r.doc_id: r.kept for r in out.collect()}
    assert len(kept) == len(rows)
    assert not kept[0] and kept[100] and kept[200] and kept[201] and kept[202] and not kept[203]


def test_an_empty_table_gives_no_rows(spark):
    assert quality.judged(quality.measured(spark.createDataFrame([], SCHEMA))).count() == 0
