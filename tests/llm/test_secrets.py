"""Secret spans. All credentials here are made up for the test."""

import random
import re

from motorstar.llm import secrets

SCHEMA = "doc_id long, text string, spans string"


def plain_spans(text):
    found = []
    for kind, pattern, group, least in [
            ("assign", r"""(?i:(?a:(password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]:
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def test_pattern_spans_equal_a_plain_search():
    rng = random.Random(2)
    bits = ["token", "SECRET", "api_key", " ", "=", ":", '"', "abc", "AKIA", "0123456789ab", "ABCDEFGH12", "é", "\n", "ſecret", "toKen"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(25)))
        assert [x[:3] for x in secrets.secret_spans(text) if x[0] != "named"] == plain_spans(text)


def test_literals_are_judged_by_the_names_they_reach():
    text = 'base = "Zx81kQp0rT"\ndb_password = base\ncolour = "Zx81kQp0rT"\nuser: admin'
    assert [text[s:e] for s, e in secrets.named_literals(text)] == ["Zx81kQp0rT"]
    assert secrets.named_literals('password = "changeme-please"') == []
    text = "privateKey => 'ab12CD34ef'+\"gh56IJ78kl\""
    assert [text[s:e] for s, e in secrets.named_literals(text)] == ["ab12CD34ef", "gh56IJ78kl"]


def test_types_prefixes_and_chains_lead_to_the_literal():
    value = "Zx81kQp0rT"
    for line in ['password: str = "%s"', 'password: string = "%s"', "let password: &'static str = \"%s\";", 'password: str | None = "%s"',
                 'password: Optional[str]="%s"', 'val password: String? = "%s"', 'var password string = "%s"',
                 'password = b"%s"', "password = r'%s'", 'password = f"%s"', 'password = @"%s"', 'password = rb"%s"',
                 'db_password = other = "%s"', 'other = db_password = "%s"', 'a = db_password = b = "%s"', 'Note: password = "%s"']:
        assert secrets.redact(line % value) == line % "[SECRET]", line
    assert secrets.named_literals(f'colour: str = "{value}"\ndef login(password: str): pass') == []
    assert secrets.redact(f"db_password = {value}==") == "db_password = [SECRET]"
    assert secrets.redact(f"db_password: ab:{value}=\nx = 1") == "db_password: [SECRET]\nx = 1"


def test_strings_may_be_quoted_in_other_ways():
    value = "Zx81kQp0rT"
    for line in ['password = """%s"""', "password = '''%s'''", 'db_password =\n    "%s"', "db_password = \\\n  '%s'",
                 "db_password: Dict[" + "x" * 300 + '] = "%s"']:
        assert secrets.redact(line % value) == line % "[SECRET]", line
    escaped = r'password = "ab\"cD12efGH34ij"'
    assert secrets.redact(escaped) == 'password = "[SECRET]"'
    assert secrets.named_literals('password = """\n"""\nx = "C:\\"') == []


def test_a_value_may_be_built_from_any_number_of_pieces():
    pieces = [f"Zx81kQp0{i:05}" for i in range(20000)]
    text = 'k = ""\n' + "".join(f'k = k + "{x}"\n' for x in pieces) + "password = k\nk = 'Other12345'"
    assert [text[s:e] for s, e in secrets.named_literals(text)] == pieces


def test_redaction_keeps_the_rest():
    assert secrets.redact('é token = "abcdef123" end') == 'é token = "[SECRET]" end'
    assert secrets.redact("nothing here: ok") == "nothing here: ok"


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "token=abcdef" + " a" * 200000, "x"), (2, "token=abcdef", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(len(r.spans) for r in secrets.scanned(docs).collect()) == [0, 0, 1, 1]
    assert sorted((r.text or "")[:14] for r in secrets.redacted(docs).collect()) == ["", "", "token=[SECRET]", "token=[SECRET]"]
    assert secrets.scanned(docs.limit(0)).count() == 0
