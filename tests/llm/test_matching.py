"""Repeated lines, benchmark windows, URL rules and archives against brute force."""

import base64
import hashlib
import re

from tablekit.llm import decontamination, line_dedup, url_filter, warc


def test_repeated_lines_go_and_first_ones_stay(docs, texts, no_docs, odd_docs):
    run, worded, seen, gone = 2, {}, set(), {}
    for i in sorted(texts):
        lines = [line.strip(" \t\n\v\f\r") for line in (texts[i] or "").split("\n")]
        worded[i], gone[i] = [line for line in lines if line], set()
        for at in range(len(worded[i]) - run + 1):
            window = tuple(worded[i][at : at + run])
            if window in seen:
                gone[i].update(range(at, at + run))
            seen.add(window)
        for at, line in enumerate(worded[i]):
            if len(line.split()) >= line_dedup.LONG:
                if line in seen:
                    gone[i].add(at)
                seen.add(line)
    found = {row["doc_id"]: row for row in line_dedup.drop_repeated_lines(docs, run, removed_col="n").collect()}
    for i in texts:
        left = [line.strip(" \t\n\v\f\r") for line in (found[i]["text"] or "").split("\n")]
        assert [line for line in left if line] == [line for at, line in enumerate(worded[i]) if at not in gone[i]], i
        assert found[i]["n"] == len(gone[i]) and (gone[i] or found[i]["text"] == texts[i])
    assert sum(map(len, gone.values())) > 50
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert sorted(len(row["text"] or "") for row in line_dedup.drop_repeated_lines(odd_docs).collect()) != []
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()


def test_long_lines_go_between_different_neighbours(spark):
    long, thai, rule = " ".join(f"word{i}" for i in range(60)), "ก" * 40, "| - | - | - | - | - |"  # made-up lines
    texts = [f"{line}\n{i} above\n{line}\n{i} below" if i == 3 else f"{i} above\n{line}\n{i} below" for line in (long, thai, rule, "A heading") for i in range(4)]
    table = spark.createDataFrame([*enumerate(texts), (99, long)], "doc_id long, text string")
    found = {row["doc_id"]: (row["text"], row["n"]) for row in line_dedup.drop_repeated_lines(table, removed_col="n").collect()}
    for first, repeats in ((0, True), (4, True), (8, False), (12, False)):
        assert found[first] == (texts[first], 0)
        for i in (1, 2, 3):
            expected = (f"{i} above\n{i} below", 1 + (i == 3)) if repeats else (texts[first + i], 0)
            assert found[first + i] == expected
    assert found[99] == ("", 1)


def test_benchmark_windows(spark, docs, texts, no_docs, odd_docs):
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    items = {"7": " ".join(texts[3].split()[2:30]), "10": texts[9][:200].upper(), "2": "x", "a": None, "b": "...", "c": "alpha BETA ömikron", "d": "alpha BETA Ömikron"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = {}
    for item, text in items.items():
        words = plain(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    found = decontamination.find_benchmark(docs, table).select("doc_id", "n_words", "items", decontamination.words_hit("hits").alias("n")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = plain(texts[row["doc_id"]])
        hit, names = set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= own
        assert (row["n_words"], row["n"], row["items"]) == (len(words), len(hit), sorted(names)), row["doc_id"]
    assert sum(row["n"] > 0 for row in found) > 5
    clean = {row["doc_id"] for row in decontamination.drop_contaminated(docs, table).collect()}
    assert clean == {row["doc_id"] for row in found if not row["n"]}
    assert decontamination.find_benchmark(no_docs, table).count() == 0
    assert decontamination.find_benchmark(docs, table.limit(0)).where("size(hits) > 0").count() == 0
    assert decontamination.find_benchmark(odd_docs, table).count() == odd_docs.count()


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    hosts = ["com", "Example.COM", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "", "a..com"]
    paths = ["", "/", "/en/", "/en", "/en/x/y?z=/en/", "/es/#/", "/x/en/", "?/", "#/en/", "/es/es/"]
    urls = [None, "no scheme", "://", "a://b://com/"] + [f"http://{host}{path}" for host in hosts for path in paths]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(list(rules.items()), "key string, verdict string")
    for row in url_filter.judge_urls(pages, table).collect():
        rest = (urls[row["doc_id"]] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [rule for rule in rules if path.startswith("/" + rule.partition("/")[2]) and ("." + host).endswith("." + rule.partition("/")[0])]
        best = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, best, rules.get(best, "allow")), urls[row["doc_id"]]
    assert url_filter.judge_urls(pages, table.limit(0)).where("rule is not null").count() == 0
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0


def test_rules_for_very_long_hosts():
    keys = lambda host, longest: list(url_filter.rule_keys(host, "/en/x/", longest))
    assert keys("a.b.com", 8) == ["a.b.com/", "com/en/", "b.com/", "com/"]
    assert keys("a." * 100_000 + "com", 7) == ["com/en/", "a.com/", "com/"]


def test_cascade_is_exact_for_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)  # many false positives, so several levels
    keys = [f"host{i}.example/" for i in range(3000)]
    listed = spark.createDataFrame([(key,) for key in keys[:500]], "key string")
    corpus = lambda test: spark.createDataFrame([(key,) for key in keys if test(key)], "key string")
    cascade = url_filter.build_cascade(listed, corpus)
    assert len(cascade.levels) > 2 and [key in cascade for key in keys] == [i < 500 for i in range(3000)]


def test_archives_round_trip(spark, scratch):
    same, odd = "<p>same</p>", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r\n"
    pages = {1: same, 2: odd, 3: same, 4: None, 5: "", 6: "é" * 50_000 + "\r", 7: "\r\n\r\n", 8: same, 9: "\r\r\n\r\n\n", 10: odd + "\r\n"}
    table = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y", html) for i, html in pages.items()], "page_id long, url string, html string").repartition(3)
    warc.write_archives(table, f"{scratch}/archives")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/archives")).collect()
    found = {int(row["metadata"]["fields"]["page"]): row for row in captures}
    assert found.keys() == pages.keys() == {int(row["response"]["url"].partition("h/")[2].partition("%")[0]) for row in captures}
    for i, html in pages.items():
        payload = (html or "").encode()
        last = max(j for j, other in pages.items() if (other or "") == (html or ""))
        answer = found[i]["response"]
        assert (answer["payload_bytes"], answer["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert answer["kind"] == ("response" if i == last else "revisit") and found[i]["request"] is not None
        assert found[i]["metadata"]["fields"].get("refers-to-page") == (None if i == last else str(last))
        assert i != last or bytes(found[i]["payload"]) == payload
    warc.write_archives(table.limit(0), f"{scratch}/none")
    assert warc.read_records(spark, f"{scratch}/none").count() == 0
