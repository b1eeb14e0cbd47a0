"""Text operators on small inputs made up for the tests; no personal data or insult in them is real."""

import hashlib
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moradia.llm import mixing
from moradia.llm.mixing import mix_sources, rake
from moradia.llm.packing import bucket_lengths, pack
from moradia.llm.personal_data import anchors, find_personal_data, luhn, personal_spans
from moradia.llm.quality import chain_marginals, classify_quality
from moradia.llm.quotes import link_quotes
from moradia.llm.revisits import canonical_url, resolve_revisits
from moradia.llm.toxicity import classify_toxicity

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return (
        True,
        kind != 1 or all(int(part) <= 255 for part in value.split(".")),
        16 <= len(digits) <= 19 and luhn(digits),
        8 <= len(digits) <= 15,
    )[kind]


def test_personal_spans_equal_plain_patterns():
    rng, automaton = random.Random(2), anchors()
    for _ in range(20_000):
        alphabet = rng.choice(["a.@-_ 1", "+1 (2)-.3x", "0123456789 -.", "1.25 @a+é", "12. -"])
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
        plain = [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_spans(text, automaton) if s[0] < 4] == plain, text


def test_personal_data_rows(spark):
    texts = [(1, "é a.b@c.org 10.0.0.1"), (2, None), (3, "see https://x.org/a and IBAN: GB82 WEST 1234 5698 7654 32")]
    rows = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1].spans == "email:2:11,ip:12:20" and (rows[1].n_email, rows[1].n_ip, rows[1].n_card) == (1, 1, 0)
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert (rows[3].n_url, rows[3].n_iban) == (1, 1)


def test_ibans_end_before_words_in_capitals():
    # Example numbers from the standard's documentation, not real accounts.
    for number in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"):
        for after in ("", " BIC COBADEFFXXX", " A B C", " Bank", ", BIC X"):
            text = f"IBAN {number}{after}"
            assert [text[a:b] for kind, a, b in personal_spans(text, anchors()) if kind == 5] == [number], text


def test_addresses_within_addresses_are_read_once():
    automaton = anchors()
    nested = "see http://archive.example/2020/http://old.example/a and HTTPS://UP.example/"
    assert [nested[a:b] for _, a, b in personal_spans(nested, automaton)] == [nested[4:52], nested[57:]]
    # A made-up text of a megabyte without any white space takes no longer for its length.
    joined, began = "http://a.example/x" * 60_000, time.process_time()
    assert personal_spans(joined, automaton) == [(4, 0, len(joined))]
    assert time.process_time() - began < 2


def test_bucket_lengths_pad_least():
    from itertools import combinations

    rng = np.random.default_rng(3)
    for most in [60] * 20 + [5000] * 20:
        lengths = np.sort(rng.choice(most, 9, replace=False)) + 1
        counts = rng.integers(1, 30, 9)

        def padding(bounds):
            return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))

        best = min(padding((*some, lengths[-1])) for some in combinations(lengths[:-1], 2))
        assert padding(bucket_lengths(lengths, counts, lengths * counts, 3)) == best


def test_batches_hold_every_document_within_budget(spark):
    texts = [(i, None if i == 3 else "w " * (i * 7 % 90), "b") for i in range(200)] + [(500, "w " * 5000, "b"), (7, "w", "b")]
    rows = pack(spark.createDataFrame(texts, "doc_id long, text string, bucket_length string"), buckets=4, batch_tokens=1000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(t[0] for t in texts)
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.bucket_length
        batches.setdefault(r.batch_id, []).append(r)
    for batch in batches.values():
        assert len(batch) == 1 or len(batch) * batch[0].bucket_length <= 1000
        assert sorted(r.position for r in batch) == list(range(len(batch)))
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_raking_meets_all_targets():
    cells = pd.DataFrame([(a, b, 100 * (i + 1)) for i, (a, b) in enumerate((a, b) for a in "xyz" for b in "pq")], columns=["a", "b", "tokens"])
    targets = {"a": pd.Series({"x": 0.2, "y": 0.3, "z": 0.5}), "b": pd.Series({"p": 0.5, "q": 0.5})}
    cells["kept"] = cells["tokens"] * rake(cells, targets, keep=0.3)
    for name, goal in targets.items():
        assert np.allclose(cells.groupby(name)["kept"].sum() / cells["kept"].sum(), goal, atol=1e-6)
    assert np.isclose(cells["kept"].sum(), 0.3 * cells["tokens"].sum())


def test_mixing_evens_out_sources(spark):
    rows = [(i, "a b c d", "big" if i % 10 else None, "en", 1) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability int")
    sampled = mix_sources(documents, {"source": {"big": 0.8, "(none)": 0.2}}, keep=0.4)
    shares = {r[0]: r[1] for r in sampled.groupBy("source").agg(F.avg(F.col("sampled").cast("int"))).collect()}
    assert abs(shares["big"] - 0.4 * 0.8 / 0.9) < 0.04 and abs(shares["(none)"] - 0.8) < 0.06
    assert sampled.count() == 4000
    assert mix_sources(documents.limit(0)).collect() == []


@pytest.mark.parametrize("in_memory", [100_000, 0])
def test_rare_sources_meet_their_targets(spark, monkeypatch, in_memory):
    monkeypatch.setattr(mixing, "COMBINATIONS_IN_MEMORY", in_memory)
    rows = [(i, "a b c d", "big" if i >= 3 else f"rare{i}", "en", "t") for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    found = mix_sources(documents, {"source": {"big": 0.999, "rare0": 0.001}}, keep=0.5).where("doc_id < 4").collect()
    rates = {r.source: r.probability for r in found}
    assert rates["rare0"] == 1 and rates["rare1"] == rates["rare2"] == 0 and abs(rates["big"] - 0.5) < 0.001


def test_topics_follow_the_words_of_a_text(spark):
    # Made-up texts on two subjects, with nothing else to tell them apart.
    subjects = ["star planet orbit moon comet galaxy telescope".split(), "flour butter oven sugar dough yeast recipe".split()]
    rng = random.Random(4)
    rows = [(i, " ".join(["the", "of", *rng.choices(subjects[i % 2], k=12)]), "s", "en") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    topics = [{r.topic for r in mix_sources(documents).collect() if r.doc_id % 2 == k} for k in (0, 1)]
    assert topics[0] and topics[1] and not topics[0] & topics[1]
    given = mix_sources(documents.withColumn("topic", F.when(F.col("doc_id") < 100, "old")), {"topic": {"old": 1.0}}, keep=0.1)
    assert {r.topic for r in given.where("sampled").collect()} == {"old"} and given.where("topic = '(none)'").count() == 300


def test_addresses_have_one_spelling(spark):
    urls = ["HTTP://www.Ex.org:80/a/?b=2&a=1#x", "https://ex.org/a?a=1&b=2", "ex.org/A", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string").orderBy("i").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["ex.org/a?a=1&b=2", "ex.org/a?a=1&b=2", "ex.org/A", None]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://e.org/", 100, "response", {"ETag": "a", "Content-Length": "9"}, "d1"),
        (2, "http://e.org/", 90_000, "response", {"ETag": "b", "Content-Length": "8"}, "d2"),
        (3, "https://www.e.org", 90_000, "revisit", {"etag": 'W/b', "Date": "now", "Content-Length": "0"}, None),
        (4, "e.org", 50_000, "revisit", {"etag": "b"}, None),
        (5, "e.org", 200_000, "revisit", None, None),
        (6, "e.org", 99, "revisit", {}, "d1"),
        (7, None, 100, "revisit", {}, "d1"),
        (8, "e.org", None, "revisit", {}, "d1"),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, s long, kind string, headers map<string,string>, digest string")
    found = {r.record_id: r for r in resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("s"))).collect()}
    assert {i: (r.response_id, r.status) for i, r in found.items()} == {
        1: (1, "response"), 2: (2, "response"), 3: (2, "resolved"), 4: (1, "changed"),
        5: (2, "unchecked"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing"),
    }
    assert found[3].headers == {"etag": "W/b", "date": "now", "content-length": "8"}


def test_quotes_become_replies(spark):
    rows = [
        (1, "c", 1, "u", "Hello  there\nall"),
        (2, "c", 2, "a", "> hello there\n> all\nFine.\n\n> > unknown\nBye"),
        (3, "c", 3, "u", ">> Hello there all\n> fine.\nOk"),
        (4, "d", 1, "u", "> hello there all"),
        (5, None, None, None, None),
    ]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, channel string, sent long, role string, text string")).collect()
    assert [(r.conversation_id, r.message_id, r.reply_to, r.text) for r in found] == [
        (1, 1, None, "Hello  there\nall"), (1, 2, 1, "Fine.\nBye"), (1, 3, 2, "Ok"), (4, 4, None, ""), (5, 5, None, ""),
    ]


def replies(spark, rows):
    table = spark.createDataFrame([(i, "c", i, "u", text) for i, text in rows], "message_id long, channel string, sent long, role string, text string")
    return {r.message_id: r.reply_to for r in link_quotes(table).collect()}


def test_trimmed_and_interleaved_quotes_become_replies(spark):
    # Made-up messages.
    first = "The train leaves at nine.\nBring a coat.\n\nWe meet at\nthe old gate."
    rows = [(1, first), (2, "Something else."), (3, "> Bring a coat.\nI will."), (4, "> we meet at the old gate.\nWhere?")]
    rows += [(5, "> The train leaves at nine.\nEarly!\n> We meet at the old\n> gate.\nFine.")]
    assert replies(spark, rows) == {1: None, 2: None, 3: 1, 4: 1, 5: 1}


def test_repeated_short_turns_are_told_apart(spark):
    # Made-up messages: 'ok' is written three times, and the last reply quotes the second one with its question.
    rows = [(1, "Tea?"), (2, "> Tea?\nok"), (3, "Cake?"), (4, "> Cake?\nok"), (5, "> ok\nGood."), (6, "Jam?"), (7, "> Jam?\nok")]
    rows += [(8, ">> Cake?\n> ok\nGreat.")]
    assert replies(spark, rows) == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: None, 7: 6, 8: 4}


def test_chain_marginals_equal_enumeration():
    from itertools import product

    rng = np.random.default_rng(1)
    evidence, moves, first = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 4, 5, 9])
    good, _ = chain_marginals(evidence, moves, first)
    for a, b in zip(first[:-1], first[1:]):
        total, sums = 0.0, np.zeros(b - a)
        for states in product((0, 1), repeat=b - a):
            weight = np.exp(sum(evidence[a:b][np.array(states, bool)]) + sum(moves[s, t] for s, t in zip(states, states[1:]))) if b > a else 1
            total, sums = total + weight, sums + weight * np.array(states)
        assert np.allclose(good[a:b], sums / total)


def test_long_chains_are_one_whole():
    rng = np.random.default_rng(2)
    evidence, moves, first = rng.normal(0, 2, 700), rng.normal(0, 2, (2, 2)), np.array([0, 1, 65, 65, 630, 700])
    good, expected = chain_marginals(evidence, moves, first)
    moved = np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        # Line by line, in logarithms.
        own = np.stack([np.zeros(b - a), evidence[a:b]], axis=1)
        ahead, behind = own.copy(), np.zeros((b - a, 2))
        for i in range(1, b - a):
            ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + moves))
            behind[-i - 1] = np.logaddexp(*(moves + own[-i] + behind[-i]).T)
        total = np.logaddexp(*ahead[-1]) if b > a else 0
        assert np.allclose(good[a:b], np.exp(ahead + behind - total)[:, 1])
        for i in range(1, b - a):
            moved += np.exp(ahead[i - 1][:, None] + moves + own[i] + behind[i] - total)
    assert np.allclose(expected, moved)


def labelled(spark, spoil):
    """Documents of made-up words; every third is spoilt and labelled 1."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(60)]
        rows.append((i, spoil(words, rng) if i % 3 == 0 else " ".join(words), int(i % 3 == 0)))
    rows += [(1000, None, None), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, y int")
    return table.select("doc_id", "text"), table.select("doc_id", F.col("y").alias("toxic"), (1 - F.col("y")).alias("quality"))


def held_out_accuracy(found, labels, name):
    joined = found.join(labels, "doc_id").where(F.col("held_out") & (F.col("doc_id") < 1000))
    return joined.agg(F.avg((F.col("predicted") == F.col(name)).cast("int"))).first()[0]


def test_toxicity_on_held_out_documents(spark):
    documents, labels = labelled(spark, lambda words, rng: " ".join([*words[:30], "zzinsult", *words[30:], rng.choice(["zzrude", "zzinsult"])]))
    found = classify_toxicity(documents, labels)
    assert held_out_accuracy(found, labels, "toxic") > 0.95
    assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == documents.count()


def test_quality_on_held_out_documents(spark):
    documents, labels = labelled(spark, lambda words, rng: "\n".join(w.upper() + "!! " + w.upper() + "!!" for w in words[:10]))
    found = classify_quality(documents, labels)
    assert held_out_accuracy(found, labels, "quality") > 0.95
    assert {r.doc_id: r.score for r in found.where("doc_id >= 1000").collect()} == {1000: 0, 1001: 0}
