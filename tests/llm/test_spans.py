"""Personal data, quality measures and fingerprints against direct definitions."""

import random
import re

import xxhash

from tablekit.llm import personal_data, quality, simhash

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPACE = "[^\\x20\\x09-\\x0D]+"


def luhn(digits):
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit if digit < 5 else 2 * digit - 9)
    return total % 10 == 0


def direct_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)]
    found += [(m.start(), m.end(), "ip") for m in ADDRESS.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda span: (span[0], personal_data.KINDS.index(span[2])))


def test_base_kinds_equal_their_patterns():
    automaton, draw = personal_data.anchors(), random.Random(1)
    pieces = ["a@b.c", "@", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "4111111111111111", "10.0.0.256", "1.2.3.4", "..", "x", "é", "(", ")", "+1 (555) 010-0199", "a@b", "\n", "0", "99", "_"]
    hits = 0
    for _ in range(6000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 14)))
        found = [span for span in personal_data.find_spans(text, automaton) if span[2] in personal_data.KINDS[:4]]
        assert found == direct_spans(text), text
        hits += len(found)
    assert hits > 3000


def test_cues_add_secrets_accounts_and_logins():
    # Credentials made up for this test.
    text = 'token = "0123abcdef99" IBAN DE12 3456 7890 12, ftp://user:word@host.example/x and Token of thanks'
    found = {(kind, text[a:b]) for a, b, kind in personal_data.find_spans(text, personal_data.anchors())}
    assert {("secret", "0123abcdef99"), ("account", "DE12 3456 7890 12"), ("url_login", "user:word@host.example")} <= found


def test_every_row_has_spans(docs, no_docs, odd_docs):
    assert personal_data.personal_data(docs).count() == docs.count()
    assert personal_data.personal_data(no_docs).count() == 0
    assert {len(row["spans"]) for row in personal_data.personal_data(odd_docs).collect()} == {0}


def test_quality_measures(texts):
    for text in texts.values():
        words = re.findall(SPACE, text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} if len(words) < 1000 else None
        lines = (text or "").split("\n")
        doubled = sum(bool(re.search(SPACE, line)) and line in lines[:i] for i, line in enumerate(lines))
        n, chars, symbols, dup_lines, repeat_words, *_ = quality.measure(text)
        assert (n, chars, symbols, dup_lines) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled)
        assert repeated is None or repeat_words == len(repeated)


def test_quality_rows(docs, no_docs, odd_docs):
    judged = {row["doc_id"]: row for row in quality.judge_quality(docs).collect()}
    assert len(judged) == docs.count() and judged[80]["base_failed"] and not judged[80]["kept"]
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {i for i, row in judged.items() if row["kept"]}
    assert quality.judge_quality(no_docs).count() == 0 and quality.judge_quality(odd_docs).count() == odd_docs.count()


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed").collect()
    right = [row["kept"] == (labels[row["doc_id"]] == 1) for row in judged if row["doc_id"] in labels]
    assert sum(right) > 0.95 * len(right)


def direct_fingerprint(text):
    words = re.findall(SPACE, "".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, texts):
    prints = {i: direct_fingerprint(text) for i, text in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = simhash.near_duplicates(docs).collect()
    assert {row["doc_id"]: (row["fingerprint"] % 2**64, row["component_id"]) for row in found} == {i: (prints[i], group[i]) for i in prints}


def test_trie_join_finds_every_near_pair(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in set(draw.choices(range(64), k=draw.randrange(6)))) for c in centres for _ in range(30)}
    rows = [(i, value - (value >> 63 << 64)) for i, value in enumerate(sorted(values))]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 3).collect()
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[max(top(a), top(b))] = min(top(a), top(b))
    found = {i: top(i) for i in root}
    root = {i: i for i in root}
    for i, a in rows:
        for j, b in rows[:i]:
            if ((a ^ b) % 2**64).bit_count() <= 3:
                root[max(top(i), top(j))] = min(top(i), top(j))
    assert found == {i: top(i) for i in root}


def test_groups_of_odd_rows(no_docs, odd_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()


def test_scripts_without_spaces_are_kept(spark):
    """Made-up texts: long ones in Chinese and Thai, short ones, and one of a single endless word."""
    chinese = "\n".join(f"这是第{i}行文字，说的是不同的事情，每一行都写得很清楚。" for i in range(20))
    thai = "\n".join(f"นี่คือข้อความบรรทัดที่{i}ซึ่งเล่าเรื่องราวที่แตกต่างกันออกไป" for i in range(20))
    texts = {1: chinese, 2: thai, 3: chinese[:60], 4: "x" * 2000, 5: None, 6: ""}
    table = spark.createDataFrame([(i, text, i) for i, text in texts.items()], "doc_id long, text string, n_words int")
    assert {row["doc_id"] for row in quality.keep_good(table).collect()} == {1, 2}
    assert not any(row["kept"] for row in quality.judge_quality(table).collect())
