"""Operations on documents, against brute force over small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from viewlens.llm import near_duplicates, packing, quality_rules, repeated_passages, source_mixing, text_sketches

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, document string"


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: random words, near and exact copies, shared passages, odd white space, NULLs and a repeated row.
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    passage = " ".join(rng.choices(words, k=45))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", f"{texts[2]} {passage}", f"new {passage}\n\tlast", passage, f"{passage} {passage}"]
    texts += [None, "", " \n\t", "one", "É ü <|endoftext|> don't", "same line\n" * 30, "a " * 5000]
    out = [(i, t, ("en", "fr", None)[i % 3], ("a", "a", "b", None)[i % 4], "k", "d") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id at all", None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_masks_cover_every_pair_within_two_bits():
    masks = near_duplicates.covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(64):
            assert any(not m & (1 << i | 1 << j) for m in masks)


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_connect_what_brute_force_connects(spark, bits):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(30)]
    prints = sorted({b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base for _ in range(12)} | {8, 17, 24, 25})
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), bits)

    def groups(pairs):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {p: find(p) for p in prints}

    close = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= bits]
    assert groups(map(tuple, links.collect())) == groups(close)


def test_one_document_of_each_group_stays(documents):
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 60 not in ids and ids.count(3) == 1


def test_repeated_windows_are_removed_as_by_brute_force(documents, rows):
    seen, left = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = (text or "").split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        left[doc_id] = [w for w, k in zip(words, keep) if k]
    unique = documents.filter("doc_id is not null and doc_id <> 3")
    found = repeated_passages.remove_repeated_passages(unique.unionByName(documents.filter("doc_id = 3").limit(1)))
    assert found.columns == [*documents.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.text or "").split() for r in found.collect()} == left


def test_windows_rise_in_number_until_none_exceeds_the_capacity():
    # Three pieces of 6 do not fit two windows of 10 uncut, though they hold less than 20 together.
    assert sorted(map(len, packing.balance([(i, 0, 6) for i in range(3)], 10))) == [1, 1, 1]
    draw = random.Random(5)
    for _ in range(50):
        pieces = [(i, 3, draw.randint(1, 63)) for i in range(draw.randint(1, 80))]
        balanced = packing.balance(pieces, 64)
        assert sorted(p for w in balanced for p in w) == pieces
        assert max(sum(p[2] for p in w) for w in balanced) <= 64
        full, left = packing.fill(pieces, 64)
        assert all(sum(p[2] for p in w) == 64 for w in full) and sum(p[2] for p in left) < 64
        tokens = sorted((i, t) for w in [*full, left] for i, start, n in w for t in range(start, start + n))
        assert tokens == [(i, t) for i, start, n in pieces for t in range(start, start + n)]


def test_packing_covers_every_token_once(documents, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack(documents.filter("doc_id <> 3"), tokenizer_file, capacity=64).collect()
    texts = {r.doc_id: r.text for r in documents.filter("doc_id <> 3").collect()}
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(found.setdefault(p.doc_id, b"")) == 4 * p.start and len(p.ids) == 4 * p.length
        found[p.doc_id] += p.ids
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert lengths.get(p.sequence_id, 0) == p.offset
        lengths[p.sequence_id] = p.offset + p.length
    assert max(lengths.values()) == 64 and sum(n < 64 for n in lengths.values()) <= 3


def test_fair_schedule_stays_within_one_block():
    slots = source_mixing.whole_slots([1, 2, 3.5, 20, 0.01], 200)
    placed = source_mixing.fair_schedule(slots)
    assert sorted(s for p in placed for s in p) == list(range(200))
    for share, own in zip(slots, placed):
        for now in range(201):
            assert abs(sum(s < now for s in own) - now * share / 200) < 1


def test_long_mixture_keeps_target_weights(spark):
    # One source has a third of all documents, 19 others share the rest.
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 19))
    documents = spark.range(19 * 3 * 300).select(F.col("id").alias("doc_id"), source.alias("source"))
    mixed = source_mixing.mix_sources(documents, block_rows=1).select("mix_slot", "source").collect()
    sizes = {r.source: r["count"] for r in documents.groupBy("source").count().collect()}
    total = sum(n**source_mixing.SHARE_EXPONENT for n in sizes.values())
    assert sorted(r.mix_slot for r in mixed) == list(range(len(mixed))) and len(mixed) > 20_000
    seen = dict.fromkeys(sizes, 0)
    for now, r in enumerate(sorted(mixed), 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - now * n**source_mixing.SHARE_EXPONENT / total) < 1 for s, n in sizes.items())


def test_mixture_uses_every_document(documents):
    mixed = source_mixing.mix_sources(documents, {"a": 1, "b": 5, None: 1}, block_rows=2)
    first = mixed.filter("mix_pass = 0").drop("mix_slot", "mix_row", "mix_pass")
    assert first.exceptAll(documents).count() == documents.exceptAll(first).count() == 0
    with pytest.raises(ValueError):
        source_mixing.mix_sources(documents, {"a": 1})


def test_repeated_words_are_counted_as_by_brute_force(documents, rows):
    def count(text):
        words = (text or "").split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        return len(words), len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})

    short = documents.filter("coalesce(length(text), 0) < 2000")
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality_rules.measure(short).collect()}
    assert found == {r[0]: count(r[1]) for r in rows if len(r[1] or "") < 2000}


def test_cutoffs_reject_few_good_documents(spark):
    # Made-up measures: bad documents are full of symbols, one good one in a thousand as well.
    bad = (F.col("id") % 5 == 0) | (F.col("id") % 1000 == 1)
    measured = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"),
        F.when(bad, 250).otherwise(1).alias("n_symbols"), F.lit(1).alias("n_lines"), F.lit(0).alias("n_dup_lines"),
        F.lit(0).alias("n_repeat_words"), F.lit(False).alias("base_failed"),
    )
    labels = measured.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    cutoffs = quality_rules.certified_cutoffs(measured, labels)
    assert cutoffs.first()["symbols_per_word"] == 2.0
    assert quality_rules.judge(measured, cutoffs).filter("not kept").count() == 4020
    few = quality_rules.certified_cutoffs(measured, labels.limit(200))
    assert few.first()["symbols_per_word"] is None


def test_all_rules_together_reject_few_good_documents(spark):
    # Made-up measures: each rule alone would reject 0.5 % of the good documents, always other ones.
    n, bad = F.col("id"), F.col("id") % 5 == 0
    hit = lambda k: bad | (n % 250 == k)
    measured = spark.range(50000).select(
        n.alias("doc_id"), F.lit("en").alias("lang"), F.lit(100).alias("n_words"),
        F.when(hit(1), 3500).otherwise(500).alias("word_chars"), F.when(hit(2), 350).otherwise(1).alias("n_symbols"),
        F.lit(100).alias("n_lines"), F.when(hit(3), 95).otherwise(0).alias("n_dup_lines"),
        F.when(hit(4), 19).otherwise(0).alias("n_repeat_words"), F.lit(False).alias("base_failed"),
    )
    labels = measured.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    judged = quality_rules.judge(measured, quality_rules.certified_cutoffs(measured, labels))
    assert judged.filter("not kept and doc_id % 5 != 0").count() <= 400
    assert judged.filter("kept and doc_id % 5 = 0").count() == 0


def test_languages_with_few_labels_share_cutoffs(spark):
    # Made-up measures: one large language, four small ones and one without labels; a tenth of each is full of symbols.
    n, bad = F.col("id"), F.col("id") % 10 == 0
    small = F.element_at(F.array(*map(F.lit, ["de", "fr", "es", None])), (F.floor(n / 10) % 4 + 1).cast("int"))
    measured = spark.range(5000).select(
        n.alias("doc_id"), F.when(n < 3000, "en").when(n < 4500, small).otherwise("it").alias("lang"),
        F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), F.when(bad, 250).otherwise(1).alias("n_symbols"),
        F.lit(1).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"), F.lit(False).alias("base_failed"),
    )
    labels = measured.filter("doc_id < 4500").select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    cutoffs = quality_rules.certified_cutoffs(measured, labels)
    assert {(r.of_lang, r.pooled, r.symbols_per_word) for r in cutoffs.collect()} == {("en", False, 2.0), (None, True, 2.0)}
    dropped = quality_rules.judge(measured, cutoffs).filter("not kept")
    assert dropped.count() == dropped.filter("doc_id % 10 = 0").count() == 500


def test_sketches_of_equal_and_short_texts(documents):
    sketched = text_sketches.with_sketch(documents)
    sizes = {r.doc_id: r.n for r in sketched.select("doc_id", F.size("sketch").alias("n")).collect()}
    assert sizes[66] == sizes[67] == sizes[68] == 0 and sizes[69] == 1
    alike = sketched.filter("doc_id in (0, 60)").select(text_sketches.fingerprint("sketch")).distinct()
    assert alike.count() == 1


def test_empty_tables(documents, tokenizer_file):
    none = documents.limit(0)
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert packing.pack(none, tokenizer_file).count() == 0
