"""Values of single operations against plain Python, on small made-up texts."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewlens.llm import language_id, near_duplicates, page_text, quality_rules, repeated_passages, text_sketches, toxicity

TEXTS = [
    None, "", " \n\t", "one", "One two", "a b c", "the cat sat on the mat the cat sat on the mat today",
    "x # y\nx # y\nz $ |\n\n  \nx # y", "1 2 3 4 5 6 1 2 3 4 5 7", "à la carte  nbsp em", "w " * 3000,
]


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.mark.parametrize("text", TEXTS)
def test_simhash_bits_are_those_of_most_shingles(text):
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0
    assert near_duplicates.simhash(text) % 2**64 == want


def test_measures_of_texts(spark):
    documents = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, words string, n_words int")
    for r in quality_rules.measure(documents).collect():
        text, words = r.text or "", _words(r.text)
        lines = [line for line in text.split("\n") if _words(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = {w: windows.count(w) for w in set(windows)}
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_lines) == (len(words), sum(map(len, words)), len(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated) and r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r.words == "old"
    assert quality_rules.measure(documents.limit(0)).count() == 0


def test_binomial_bound_is_exact(spark):
    cases = [(k, n, p) for n in (1, 50, 700) for k in (0, 1, 3, 7) if k <= n for p in (0.01,)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint, p double")
    for r in rows.select("*", quality_rules._at_most(F.col("k"), F.col("n"), 0.01).alias("found")).collect():
        exact = sum(math.comb(r.n, i) * r.p**i * (1 - r.p) ** (r.n - i) for i in range(r.k + 1))
        assert r.found == pytest.approx(1.0 if r.k > r.n * r.p else exact)


def test_sketches_merge_into_that_of_all_shingles(spark):
    long = " ".join(f"word{i % 97} and{i}" for i in range(400))
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, long, long[: len(long) // 2]])]
    sketched = text_sketches.with_sketch(spark.createDataFrame(rows, "doc_id int, text string, words string"))
    found = {r.doc_id: r for r in sketched.collect()}
    assert all(r.words == "kept" and list(r.sketch) == sorted(set(r.sketch)) for r in found.values())
    assert found[len(TEXTS)].sketch and set(found[len(TEXTS)].sketch) > set(found[len(TEXTS) + 1].sketch[1:])
    # Single shingles: most of them lie above the fraction, and the sketch of all keeps those below and the smallest.
    single = text_sketches.with_sketch(spark.range(200).select(F.concat(F.lit("only"), "id").alias("text")))
    hashes = [r.sketch[0] for r in single.collect()]
    below = -(1 << 63) + (1 << 64) // text_sketches.SCALE

    def sketch(some):
        return sorted({h for h in some if h < below} | {min(some)})

    pairs = [(sketch(hashes[a:b]), sketch(hashes[b:c])) for a, b, c in ((0, 1, 2), (2, 5, 6), (6, 90, 200))]
    merged = spark.createDataFrame(pairs, "a array<bigint>, b array<bigint>").select("*", text_sketches.merged("a", "b").alias("both"))
    assert sorted(r.both for r in merged.collect()) == sorted([sketch(hashes[:2]), sketch(hashes[2:6]), sketch(hashes[6:])])


def _page(number, tag):
    words = " ".join(f"word{(number * 7 + i) % 50}" for i in range(40))
    return (
        f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy</div><{tag}><h1>Head {number}</h1>"
        f"<p>{words}</p><p>more {words}</p></{tag}><footer>by us</footer></body></html>"
    )


@pytest.mark.parametrize("learned", ["article", "div"])
def test_articles_are_found_without_their_tag(spark, learned):
    trees = page_text.fit([_page(i, learned) for i in range(30)])
    pages = [(i, _page(i, tag), "old") for i, tag in enumerate(["article", "div", "section", "div"])]
    pages = spark.createDataFrame(pages * 2, "page_id int, html string, text string")
    for r in page_text.extract_text(pages, trees).collect():
        lines = r.text.split("\n")
        assert lines[0] == f"Head {r.page_id}" and len(lines) == 3 and lines[2].startswith("more word")
    assert page_text.extract_text(pages.limit(0), trees).count() == 0


def test_scores_of_a_table_keep_its_columns(spark):
    rng = random.Random(6)
    usual = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(200)]

    def text(toxic):  # made-up insults mark the toxic texts
        words = rng.choices(usual, k=60)
        words[::20] = rng.choices(["zworghead", "plimfukker"], k=3) if toxic else words[::20]
        return " ".join(words)

    labels = [i % 2 for i in range(400)]
    model = toxicity.fit([text(t) for t in labels], labels, 0.5)
    rude, plain = text(1), text(0)
    rows = [(1, rude, "x"), (1, rude, "x"), (2, plain, "y"), (3, None, "z"), (4, "", "z")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, score string")
    scored = toxicity.score_toxicity(documents, model).collect()
    assert len(scored) == 5 and {(r.doc_id, r.predicted) for r in scored} == {(1, 1), (2, 0), (3, 0), (4, 0)}
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0


def test_languages_of_a_table_keep_its_columns(spark):
    model = language_id.fit(["kalomi kaloka milo"] * 20 + ["schuberung berschu ung"] * 20, ["xa"] * 20 + ["xb"] * 20)
    rows = [(1, "milo kalo", "a"), (1, "milo kalo", "a"), (2, None, "b"), (3, "123 !", "c")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, _found string")
    found = language_id.identify_languages(documents, model).collect()
    assert sorted((r.doc_id, r.lang_pred, r._found) for r in found) == [(1, "xa", "a"), (1, "xa", "a"), (2, "und", "b"), (3, "und", "c")]
    assert language_id.identify_languages(documents.limit(0), model).count() == 0


def test_kept_words_after_removal(spark, tmp_path):
    passage = [f"p{i}" for i in range(25)]
    texts = [["a", *passage, "b"], ["c", "d", *passage, "e"], passage[:19] + ["end"], [*passage, *passage], []]
    rows = [(i, " \t".join(t) + "\n" if t else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    seen, want = set(), {}
    for i, words in enumerate(texts):
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeated_passages.document_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
