"""Personal data and secrets against plain regular expressions, and on very long texts. All data are made up for the test."""

import hashlib
import random
import re
import string

from playmart.llm import personal_data, secrets

SCHEMA = "doc_id bigint, text string, kind string, start int, word string"


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}
SECRET = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def plain(text, kinds, by_start):
    found = [(m.start(), i, m.end()) for i, (pattern, fits) in enumerate(kinds.values()) for m in re.finditer(pattern, text or "") if fits(m)]
    found.sort(key=None if by_start else lambda f: (f[1], f[0]))
    names = list(kinds)
    listed = ",".join(f"{names[i]}:{a}:{b}" for a, i, b in found)
    return (*[sum(i == k for _, k, _ in found) for i in range(len(kinds))], hashlib.sha256(listed.encode()).hexdigest())


def invented(n=150):
    r = random.Random(6)
    parts = ["a.b@c-d.example", "x@@y.z", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+49 (30) 123-4567",
             "+1", "++12 345678 9", "é", "\n", "\t", " ", "-", "Secret: 'abcdefg'", "API_KEY=ab.cd=", "token = x", "AKIA" + "Q7" * 9, "AKIA123",
             "deadbeef" * 3, "deadbeef" * 4, "🙂", ".", "password", "0123456789" * 3]
    return [(i, "".join(r.choices(parts, k=r.randint(1, 90)))) for i in range(n)] + [(n, None), (n + 1, "")]


def frame(spark, docs):
    return spark.createDataFrame([(*d, "k", 1, "w") for d in docs], SCHEMA)


def test_fixed_patterns_find_what_plain_expressions_find(spark):
    docs = invented()
    rows = frame(spark, docs).repartition(3)
    found = {r.doc_id: tuple(r)[1:-1] for r in personal_data.found_personal_data(rows).collect()}
    assert found == {i: plain(t, PERSONAL, False) for i, t in docs}
    found = {r.doc_id: tuple(r)[1:-1] for r in secrets.found_secrets(rows).collect()}
    assert found == {i: plain(t, SECRET, True) for i, t in docs}


def test_very_long_texts(spark):
    r = random.Random(3)
    key = "".join(r.choices(string.ascii_letters + string.digits, k=1_000_000))
    numbers = " ".join(str(r.randrange(10**6, 10**9)) for _ in range(100_000))
    found = {x.doc_id: x.spans for x in secrets.found_secrets(frame(spark, [(1, "ab " + key), (2, numbers), (3, "ab12" * 250_000)])).collect()}
    assert found == {1: "random:3:1000003", 2: "", 3: "hex:0:1000000"}
    phones = " ".join(f"+49 30 {r.randrange(10**6, 10**7)}," for _ in range(20_000))
    found = {x.doc_id: (x.n_phone, x.spans) for x in personal_data.found_personal_data(frame(spark, [(1, numbers), (2, phones)])).collect()}
    assert found[1] == (0, "") and found[2][0] == 20_000


def test_a_label_at_the_start_of_a_line_announces_numbers(spark):
    known = [(i, f"some text\nphone: +49 30 {1234567 + i}") for i in range(9)]
    rows = personal_data.found_personal_data(frame(spark, [*known, (20, "other line\nphone: 5550199123")])).collect()
    assert next(r.spans for r in rows if r.doc_id == 20) == "phone:18:28"
