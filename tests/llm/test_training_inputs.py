"""Token files, the source audit, hard negatives, short benchmark items and the whole pipeline on made-up rows."""

import os
import random
import zlib

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F
from test_operators import made_up_texts

import corpus_pipeline
from dockpulse.llm import (benchmark_leaks, hard_negatives, license_scan, mixture, near_copies, source_divergence,
                           token_files)

ODD = [None, "", " \n\t ", "don't  STOP\x1cé É́ ß Σας 12345", "<|endoftext|> x", "a" * 5000, "　wide\xa0spaces\x85", "😀" * 40]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("space_splits", [True, False])
def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, tokenizer, space_splits, monkeypatch):
    from tokenizers import Tokenizer
    texts = dict(enumerate([*ODD, *made_up_texts(60)], start=-3))
    docs = spark.createDataFrame([(i, t, "s", 7) for i, t in texts.items()], "doc_id long, text string, start string, tokens int")
    token_files.write_token_files(docs.repartition(4), str(tmp_path), tokenizer, 2, space_splits, metadata=("start", "tokens"))
    back = token_files.read_token_files(spark, str(tmp_path))
    rows, known, before = {r.doc_id: r for r in back.collect()}, Tokenizer.from_file(tokenizer), 0
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksum(back).collect()}
    for i in sorted(texts):
        ids = [*known.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].tokens) == (before, len(ids), ids)
        assert rows[i].metadata.asDict() == {"start": "s", "tokens": 7}
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


def test_repeated_and_missing_ids_stay_in_token_files(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path), tokenizer, 2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 1, 1, 1]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(5)]


def test_source_divergence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 20)  # several blocks
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 100)
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 50)
    draw = random.Random(2)
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["b", "é", "Z", None]), t) for t in [*ODD, *made_up_texts(120)]]
    rows += [("xx", "few", "Word"), ("xx", "words", None)]  # a language without any kept term
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit("x")).repartition(5)
    got = source_divergence.source_divergence(docs, str(tmp_path), min_docs=6, top_terms=9)
    assert sorted(tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in got.collect()) == (
        plain.source_divergence(rows, 6, 9))


def test_hard_negatives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 9)
    draw = np.random.default_rng(3)
    vectors = draw.normal(0.2, 0.3, (300, 20)).round(2)
    vectors[100:160] = vectors[100]  # one vector very often
    rows = [(i, i % 3, [float(x) for x in v]) for i, v in enumerate(vectors)]
    left_out = [(500, None, [1.0] * 20), (510, 1, None), (520, 1, [None] * 20), (530, 1, [float("nan")] * 20), (540, 1, [float("inf")] * 20)]
    table = spark.createDataFrame(rows + left_out, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit(1))
    got = hard_negatives.hard_negatives(hard_negatives.usable_vectors(table), F.col("vec_id") % 10 == 0, str(tmp_path))
    whole = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, got.collect())) == plain.hard_negatives(whole, lambda i: i % 10 == 0)


def test_empty_tables(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer, 2)
    assert token_files.with_checksum(token_files.read_token_files(spark, f"{tmp_path}/tokens")).count() == 0
    assert source_divergence.source_divergence(docs, f"{tmp_path}/audit").count() == 0
    vectors = hard_negatives.usable_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") == 1, f"{tmp_path}/negatives").count() == 0


def test_items_of_every_length_are_found(spark):
    """Invented items of 5 to 68 letters: short ones as they are, others with as many edits as are allowed, or one more."""
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    items = [(n, letters(n)) for n in range(5, 69)]
    allowed = {n: min(n // 10, n // 8 - 1) if n >= 24 else 0 for n, _ in items}
    texts = []
    for n, item in items:
        for edits in {0, allowed[n], allowed[n] + 1}:
            spots = draw.sample(range(n), edits)
            changed = "".join("7" if i in spots else c for i, c in enumerate(item))
            texts.append(f"{letters(30)} {changed} {letters(30)}")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    expected = {(d, n) for d, text in enumerate(texts) for n, item in items
                if (plain.fewest_edits(text, item) <= allowed[n] if n >= 24 else item in text.split(" "))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_texts_from_one_template_do_not_meet_in_a_tile(spark, tmp_path):
    """Texts that differ in their last word share nine of eleven shingles: too few, so no pair of them is to be compared."""
    words = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(i, f"{words} w{i}") for i in range(300)], "doc_id long, text string")
    got = near_copies.near_copies(docs, str(tmp_path), 3, 90).collect()
    assert all(r.component_id == r.doc_id and r.n_shingles == 10 for r in got) and len(got) == 300
    assert spark.read.parquet(f"{tmp_path}/other-pairs").count() == 0


def test_pipeline_end_to_end(spark, tmp_path):
    texts = [t for t in made_up_texts(80) if len(t) > 200]
    item = " ".join(f"question{i} about{i % 7} things{i % 5}" for i in range(12))
    rows = [(i, t, "en", "ab"[i % 2], 5) for i, t in enumerate([*texts, f"{texts[0]} {item}", "12 34", None])] + [(None, texts[1] + " x", "en", "a", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, repeats int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "text", "lang", "source", "repeats"]
    got = {r.doc_id: r for r in mix.collect()}
    assert not {None, len(texts), len(texts) + 1, len(texts) + 2} & set(got)
    assert len({r.text for r in got.values()}) == len(got) > 10 and all(1 <= r.repeats <= 3 for r in got.values())


def test_long_licence_texts_are_found_with_small_changes(spark):
    """Invented licence texts of 20 to 300 words, whole, with words left out, added or replaced, and cut in half."""
    draw = random.Random(6)
    prose = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    notices = {" ".join(prose(n)): f"long-{n}" for n in (20, 63, 66, 130, 300)}
    texts = []
    for notice in notices:
        own = notice.split()
        texts += [own, own[:9] + own[10:], own[:9] + ["new"] + own[9:], own[:9] + ["new"] + own[10:], own[:len(own) // 2], own[::-1]]
    docs = [(i, prose(40) + own + prose(40)) for i, own in enumerate(texts)]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string"), {"cc by": "cc-by"}, notices)
    got = {r.doc_id: r.labels for r in license_scan.license_summary(found).collect()}
    assert got == {i: ",".join(plain.notices(t, notices)) for i, t in docs}
    assert sum(bool(labels) for labels in got.values()) == 4 * len(notices)


def test_very_many_sources_are_routed(spark):
    supply = {(f"s{i}",): 100 + i for i in range(10_000)} | {("s1", "s2"): 50}
    taken = mixture.route(supply, {f"s{i}": 3 * i for i in range(10_000)})
    assert taken[("s200",)] == 600 and taken[("s9",)] == 27 and taken[("s9000",)] == 27_000


def test_documents_of_several_sources_fill_the_quotas(spark, tmp_path):
    members = spark.createDataFrame([(i, 10 + i % 7, [["a"], ["a", "b"], ["b", "c"]][i % 3]) for i in range(900)],
                                    "doc_id long, size long, sources array<string>")
    got = mixture.select_documents(members, {"a": 3000, "b": 5000, "c": 4000}, str(tmp_path)).collect()
    assert abs(sum(r["size"] * r["repeats"] for r in got) - 12_000) <= 30
    # Words that only a can use are at most a quota of a.
    assert sum(r["size"] * r["repeats"] for r in got if r["sources"] == ["a"]) <= 3000 + 10
