"""Text operators against brute force, exact round trips and odd rows."""

import base64
import gzip
import hashlib
import math
import random
from collections import Counter
from urllib.parse import quote

import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import decontaminate, html_text, licences, line_rules, mixing, secrets, sharding, simhash, suffix_tree, warc

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me") for b in ("la", "no", "si", "du", "ve")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, host string, row bigint, token string, n int, fp string, line string"


def prose(chance: random.Random, n: int) -> str:
    return " ".join(chance.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, copies, near copies, and nulls, empty, repeated and very long rows."""
    chance = random.Random(4)
    texts = [prose(chance, 60) for _ in range(30)]
    texts += [texts[0], texts[0], texts[1] + " again", "", None, " \n\t ", "one", "x " * 30_000, texts[2].upper()]
    rows = [(i, x, "en" if i % 3 else None, f"s{i % 2}") for i, x in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With columns whose names the operators use inside."""
    return spark.createDataFrame([(*x, 1, "h", 7, "t", 3, "f", "l") for x in rows], SCHEMA).cache()


ALL = {
    "line_rules": line_rules.line_rules,
    "apply_line_rules": line_rules.apply_line_rules,
    "near_duplicates": simhash.near_duplicates,
    "drop_near_duplicates": simhash.drop_near_duplicates,
    "scan_licences": licences.scan_licences,
    "scan_secrets": secrets.scan_secrets,
    "score_documents": suffix_tree.score_documents,
    "mix": lambda x: mixing.mix(x, ("lang", "source")),
    "shuffle_into_shards": lambda x: sharding.shuffle_into_shards(x, 5),
    "sharded_documents": lambda x: sharding.sharded_documents(x, 5),
    "contained_items": lambda x: decontaminate.contained_items(x, x.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", ALL)
def test_empty_tables_give_empty_results(documents, name):
    assert ALL[name](documents.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["line_rules", "near_duplicates", "scan_licences", "scan_secrets", "score_documents", "shuffle_into_shards", "sharded_documents"])
def test_every_row_returns_once(documents, rows, name):
    got = Counter(x.doc_id for x in ALL[name](documents).select("doc_id").collect())
    assert got == Counter(x[0] for x in rows)


def test_line_rules_remove_shared_lines_but_not_copies(spark):
    chance = random.Random(1)
    banner = "Sign up for our letter No. {}"
    unique = [(i, f"{prose(chance, 30)}\n{banner.format(i)}\n{prose(chance, 30)}", "h") for i in range(40)]
    poor = [(100 + i, "\n".join(x for x in (prose(chance, 5), banner.format(i), banner.format(0) + "\n" + banner.format(1), banner.format(2))), "h") for i in range(5)]
    copies = [(200 + i, unique[0][1].replace(banner.format(0), prose(random.Random(2), 40)), "h") for i in range(40)]
    docs = spark.createDataFrame(unique + poor + copies, "doc_id bigint, text string, source string")
    got = {x.doc_id: x for x in line_rules.line_rules(docs).collect()}
    assert all(got[i].removed == [1] and got[i].kept for i in range(40))
    assert not any(got[i].kept for i in range(100, 105))
    assert all(got[i].removed is None and got[i].kept for i in range(200, 240))
    cut = {x.doc_id: x.text for x in line_rules.apply_line_rules(docs).collect()}
    assert cut[3] == unique[3][1].replace("\n" + banner.format(3), "") and set(cut) == {i for i, x in got.items() if x.kept}


def test_line_rules_remove_whole_footers(spark):
    chance = random.Random(11)
    footer, article = ([prose(chance, 4) for _ in range(10)] for _ in range(2))
    pages = [(i, "\n".join([prose(chance, 60), prose(chance, 40), *footer]), "h") for i in range(40)]
    poor = [(100 + i, "\n".join([prose(chance, 5), *footer]), "h") for i in range(5)]
    copies = [(200 + i, "\n".join([*article, prose(chance, 4), *footer]), "h") for i in range(40)]
    got = {x.doc_id: x for x in line_rules.line_rules(spark.createDataFrame(pages + poor + copies, "doc_id bigint, text string, source string")).collect()}
    assert all(sorted(got[i].removed) == list(range(2, 12)) and got[i].kept for i in range(40))
    assert not any(got[i].kept for i in range(100, 105))
    assert all(sorted(got[i].removed) == list(range(11, 21)) and got[i].kept for i in range(200, 240))


def test_repeated_words_match_a_plain_count():
    chance = random.Random(3)
    for _ in range(50):
        words = [chance.choice("ab") for _ in range(chance.randrange(40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)}
        assert line_rules.repeated_words(words) == len(covered)


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, rows):
    prints = [plain_fingerprint(x[1]) for x in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((x[0], f"{p:016x}", first[g]) for x, p, g in zip(rows, prints, group))
    assert Counter(tuple(x) for x in simhash.near_duplicates(documents).collect()) == expected


def test_one_document_of_each_group_stays(spark):
    chance = random.Random(9)
    a, b, c, d, e = (prose(chance, 60) for _ in range(5))
    rows = [(1, a), (2, a), (2, b), (2, c), (2, c), (None, d), (None, e), (None, a), (3, e)]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(1, a), (2, b), (2, c), (None, d), (3, e)])


def test_crowded_buckets_keep_every_link(spark):
    """Fingerprints in a long chain of single bits, in buckets far above the piece size."""
    chain = [0]
    for i in range(60):
        chain.append(chain[-1] ^ (1 << i))
    links = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in chain], "fp bigint"), 1, 3, bucket_rows=4).collect()
    reached = {0}
    for _ in chain:
        reached |= {y for a, b in links for x, y in ((a, b), (b, a)) if x in reached}
    assert reached == set(chain)


def test_contained_items_match_exact_containment(spark):
    chance = random.Random(5)
    items = [(i, prose(chance, chance.choice([3, 8, 20, 50]))) for i in range(25)] + [(30, None), (30, None)]
    docs = []
    for i in range(40):
        words = (chance.choice(items[:25])[1]).split()
        if i % 3 == 0:
            words[len(words) // 2] = "changed"
        docs.append((i, f"{prose(chance, 800)}, {' '.join(words).upper()}! {prose(chance, 10)}"))

    def shingles(text, n):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def contains(text, item):
        n = min(5, len(item.split()))
        return len(shingles(item, n) & shingles(text, n)) >= 0.8 * len(shingles(item, n))

    expected = {(d, i) for d, text in docs for i, item in items if item and contains(text, item)}
    got = decontaminate.contained_items(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert expected and {(x.doc_id, x.item_id) for x in got.collect()} == expected


def test_budgets_go_to_siblings_first(spark):
    leaves = [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)]
    frame = spark.createDataFrame(leaves, "lang string, source string, room bigint")
    got = {(x.lang, x.source): round(x.budget) for x in mixing.leaf_budgets(frame, ["lang", "source"], {"lang": {"a": 3.0}}, 400).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 50, ("b", "y"): 50}
    got = {(x.lang, x.source): round(x.budget) for x in mixing.leaf_budgets(frame, ["lang", "source"], {"lang": {"a": 0.0}}, 400).collect()}
    assert got == {("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 200, ("b", "y"): 200}


def test_mix_meets_the_budget(spark):
    chance = random.Random(6)
    docs = spark.createDataFrame([(i, prose(chance, 20), "en", "big" if i % 4 else "small") for i in range(800)], "doc_id bigint, text string, lang string, source string")
    got = mixing.mix(docs, ("lang", "source"), budget_share=0.9, max_epochs=2).collect()
    tokens = Counter()
    for x in got:
        tokens[x.source] += x.n_tokens * x.epochs
    assert tokens["small"] == 7200 and tokens["big"] == 7200


def test_shards_are_exact_and_repeatable(documents, rows):
    got = sharding.shuffle_into_shards(documents.select("doc_id", "text"), 5).collect()
    slots = {s: sorted(x.slot for x in got if x.shard == s) for s in range(5)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(documents.select("doc_id", "text").repartition(3), 5).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_hypergeometric_draws_follow_the_law():
    chance = random.Random(7)
    draws = Counter(sharding.hypergeometric(chance.random(), 4, 6, 5) for _ in range(20_000))
    for k in range(5):
        assert abs(draws[k] / 20_000 - math.comb(4, k) * math.comb(6, 5 - k) / math.comb(10, 5)) < 0.02


def test_base_scores_match_a_plain_count_and_contexts_help(spark):
    chance = random.Random(8)
    phrases = [prose(chance, 3) for _ in range(20)]
    texts = [" ".join(chance.choice(phrases) for _ in range(30)) for _ in range(120)] + [None, "unseen words"]
    got = suffix_tree.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    tokens = {x.doc_id: [*(texts[x.doc_id] or "").split(), "</s>"] for x in got}
    counts = Counter(t for x in got if not x.held_out for t in tokens[x.doc_id])
    total = sum(counts.values())
    for x in got:
        expected = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[x.doc_id])
        assert x.base_score == pytest.approx(expected) and x.train_tokens == total and x.n_tokens == len(tokens[x.doc_id])
        assert x.n_known == sum(counts[t] > 0 for t in tokens[x.doc_id])
    held_out = [x for x in got if x.held_out and x.n_tokens > 10]
    assert held_out and sum(x.score for x in held_out) > 0.8 * sum(x.base_score for x in held_out)


def test_every_state_is_a_distribution(spark):
    root = {1: 0.5, 2: 0.3, 3: 0.15}  # 0.05 for all other words
    words = spark.createDataFrame([(x, 100, math.log10(p)) for x, p in root.items()], "seq bigint, n bigint, log double")
    pairs = {12: (1, 2, 80), 21: (2, 1, 70), 13: (1, 3, 15)}
    counts = spark.createDataFrame([(seq, *x) for seq, x in pairs.items()], "seq bigint, prefix bigint, suffix bigint, n bigint")
    level, states = suffix_tree.grow(words, counts, 5.0, 1.0)
    logs, back = {x.seq: x.log for x in level.collect()}, {x.seq: x.back for x in states.collect()}
    assert set(back) == {1, 2}
    for word in root:
        rest = 10 ** back.get(word, 0)
        assert sum(10 ** logs[10 * word + x] if 10 * word + x in logs else p * rest for x, p in root.items()) + 0.05 * rest == pytest.approx(1)


def test_contexts_stay_in_the_tree_when_the_corpus_grows(spark):
    phrase = " ".join(f"w{i}" for i in range(10))
    texts = [phrase] * 7 + ["x " * 1_000_000] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {x.doc_id: x for x in suffix_tree.score_documents(docs).collect()}
    assert got[0].train_tokens > 7 * 2**20 and got[0].score > 0.5 * got[0].base_score


def test_scores_do_not_depend_on_what_tasks_hold(spark, monkeypatch):
    chance = random.Random(8)
    docs = spark.createDataFrame([(i, prose(chance, 40)) for i in range(60)], "doc_id bigint, text string")
    held = {x.doc_id: x.score for x in suffix_tree.score_documents(docs).collect()}
    monkeypatch.setattr(suffix_tree, "HELD_SHARE", 2.0)
    assert {x.doc_id: x.score for x in suffix_tree.score_documents(docs).collect()} == pytest.approx(held)


def test_archives_return_what_was_written(spark, scratch):
    marker = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # a payload that looks like a record
    pages = [(1, "http://a", "é" * 600), (5, "http://b", "é" * 600), (3, None, "é" * 600), (7, "http://c", "short"), (8, "http://d", "short"), (9, "u", None), (10, "u", marker * 40), (None, "u", "x")]
    frame = spark.createDataFrame([(*x, "clash") for x in pages], "page_id bigint, url string, html string, payload_digest string").drop("payload_digest")
    warc.write_archives(frame, f"{scratch}/archives", records_per_file=2)
    captures = warc.assemble(warc.read_records(spark, f"{scratch}/archives"))
    got = {x.page_id: x for x in warc.captured_pages(captures).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if page_id in (1, 3) else ("response", None))
    nested = {x.metadata.fields.get("page-id"): x for x in captures.collect()}
    assert bytes(nested["10"].response.payload).decode() == marker * 40 and nested["10"].request.concurrent_to == nested["10"].response.record_id
    warc.write_archives(frame.limit(0), f"{scratch}/none")
    assert warc.assemble(warc.read_records(spark, f"{scratch}/none")).count() == 0


def test_main_text_leaves_out_the_rest(spark):
    page = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><div id=story><h2>A &amp; B</h2><p>{0}<p>{0} <b>bold</b><br>end</div>
    <div class=comments><p>First!</div><footer>&copy;</footer></body></html>""".format("Some longer words here. " * 8)
    long = ("Some longer words here. " * 8).strip()
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "plain  text"), (4, "u", "<p>a<p"), (4, "u", "<p>a<p")], "page_id int, url string, html string")
    got = sorted((x.page_id, x.text, x.n_chars) for x in html_text.extract_text(pages).collect())
    story = f"A & B\n\n{long}\n\n{long} bold end"
    assert got[0] == (1, story, len(story)) and got[1:3] == [(2, "", 0), (3, "plain text", 10)] and got[3][0] == 4


def test_licence_expressions():
    assert licences.evaluate("mit or gpl-3.0-only and cc-by-nc-4.0") == (["mit", "gpl-3.0-only", "cc-by-nc-4.0"], 0.9)
    assert licences.evaluate("(mit or gpl-3.0-only) and cc-by-nc-4.0")[1] == 0.2
    assert licences.evaluate("gpl-2.0-only with classpath-exception-2.0") == (["gpl-2.0-only"], 0.7)
    assert licences.evaluate("mit or") is None and licences.evaluate("(mit") is None and licences.evaluate("") is None
    text = "CC BY; cc-by cc by\nSPDX-License-Identifier: ISC\nMIT\nLicense"
    assert licences.scan(text, licences.automaton()) == (12, 4, 0, 10, "cc-by,mit", "cc-by,isc,mit", 0.9)


def test_secrets_are_found_through_layers():
    secret = 'password = "made-up-1234"'  # made up for the test
    packed = base64.b64encode(gzip.compress(quote(secret, safe="").encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    for hidden, kind in ((quote(secret, safe=""), "url/assign"), (packed, "base64/url/assign"), (escaped, "unicode/assign")):
        assert secrets.spans(f"see {hidden} here") == [(kind, 4, 4 + len(hidden))]
    assert secrets.report("token: secret: abcdefghij")[0] == 0  # the short value ends the match
    assert secrets.spans("語" * 300_000 + "% \\u " + quote(secret, safe="")) == [("url/assign", 300_005, 300_005 + len(quote(secret, safe="")))]
    assert secrets.spans("a%25252541") == [] and secrets.report("")[3] == hashlib.sha256(b"").hexdigest()


def test_every_encoded_copy_of_a_secret_is_reported():
    secret = "password=made-up-1234"  # made up for the test
    packed, escaped = base64.b64encode(secret.encode()).decode(), quote(secret, safe="")
    outer = [base64.b64encode(f"{x} {packed}".encode()).decode() for x in ("first", "second")]
    text = " ".join([secret, packed, escaped, packed, *outer, f"{secret}&{escaped}"])
    got = secrets.spans(text)
    covered = "".join(" " if any(a <= i < b for _, a, b in got) else c for i, c in enumerate(text))
    assert not covered.strip()
    assert [x[0] for x in got] == ["assign", "base64/assign", "url/assign", "base64/assign", "base64/base64/assign", "base64/base64/assign", "assign", "url/assign"]
    assert secrets.spans(f"{secret}&a%20b") == [("assign", 0, len(secret))]


def test_encoded_secrets_are_found_in_any_bytes_and_over_lines():
    chance = random.Random(2)
    secret = "password=made-up-1234"  # made up for the test
    noise = "".join(chance.choice("ghijklmnop \n") for _ in range(400))
    for data in (secret.encode("utf-16"), secret.encode("utf-16-be"), f"é {secret}".encode("latin-1"), f"\x1b[1m{secret}\x1b[0m".encode()):
        packed = base64.b64encode(data).decode()
        assert secrets.spans(f"see {packed} here") == [("base64/assign", 4, 4 + len(packed))]
    for data in (f"{'.' * 50}{secret}".encode(), gzip.compress(f"{noise} {secret}".encode()), gzip.compress(noise.encode()) + gzip.compress(secret.encode())):
        packed = base64.encodebytes(data).decode().strip()
        assert "\n" in packed and secrets.spans(f"see:\n{packed}\n\nhere") == [("base64/assign", 5, 5 + len(packed))]
    cut = base64.b64encode(gzip.compress(noise.encode())[:-40]).decode()
    assert secrets.spans(cut) == [("base64-cut/unread", 0, len(cut))]
