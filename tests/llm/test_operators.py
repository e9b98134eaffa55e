"""Every corpus operator against a plain version, on small made-up texts with odd rows."""

import random

import numpy as np
import plain
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from dockpulse.llm import (benchmark_leaks, chat, exact_copies, fuse_filter, language, license_scan, mixture,
                           near_copies, quality, repeated_lines, repeated_passages)

SCHEMA = "doc_id long, text string, lang string, source string, digest string, key int"


def made_up_texts(n=160, seed=1):
    """Invented words in texts with copies, near copies, shared lines and shared passages."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(300)]
    sentence = lambda k: " ".join(draw.choices(vocabulary, k=k))
    footer, passage, texts = "Read the full story on our pages", sentence(40), []
    for _ in range(n):
        kind = draw.random()
        if kind < 0.2 and texts:
            texts.append(draw.choice(texts))
        elif kind < 0.5 and texts:
            words = draw.choice(texts).split(" ")
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            lines = [sentence(draw.randint(1, 40)) for _ in range(draw.randint(1, 6))]
            lines += [footer.upper() + " \t"] * (draw.random() < 0.3) + [passage] * (draw.random() < 0.2)
            texts.append("\n".join(lines))
    return texts


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " \n\t ", "Word", "two words", "!!! 123", "\n\n", "a" * 400, "é" * 120, "a" * 400 + "b",
           "Under the MIT License, or the Apache  LICENSE.", "GNU General Public License", "cc-by cc by CC/BY",
           " ".join(f"w{i % 700}" for i in range(30_000))]
    return list(enumerate(made_up_texts() + odd, start=-5))


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, t, ["en", "fr", None][i % 3], ["b", None, "a", "Z"][i % 4], "x", 1) for i, t in rows]
    return spark.createDataFrame(table, SCHEMA).repartition(5)


@pytest.fixture
def run_dir(tmp_path):
    return str(tmp_path)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, rows, run_dir):
    got = by_id(exact_copies.exact_copies(docs, run_dir))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["digest"].hex()) for i, r in got.items()} == plain.copies(rows)


def test_filter_has_no_false_negatives_and_few_false_positives():
    for n in (0, 1, 2, 50, 20_000):
        keys = np.random.default_rng(n).integers(-2**63, 2**63 - 1, n)
        stored = fuse_filter.build(np.concatenate([keys, keys[:1]]))
        assert fuse_filter.contains(stored, keys).all()
        assert fuse_filter.contains(stored, np.arange(20_000)).mean() < 0.01


def test_repeated_lines(docs, rows):
    got = by_id(repeated_lines.drop_repeated_lines(docs))
    assert {i: (r["n_lines"], r["n_dropped"], r["text"]) for i, r in got.items()} == plain.without_repeated_lines(rows)


def test_license_phrases(docs, rows):
    got = by_id(license_scan.license_summary(license_scan.scan_licenses(docs)))
    assert {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
            for i, r in got.items()} == plain.license_phrases(rows, license_scan.PHRASES)


def test_changed_notice_is_found(spark):
    text = "x y permission is hereby granted free of charge to any other person obtaining a copy of this software"
    table = spark.createDataFrame([(1, text), (2, "permission to any person")], "doc_id long, text string")
    got = by_id(license_scan.license_summary(license_scan.scan_licenses(table)))
    assert got[1]["labels"] == "mit-notice" and 0.8 < got[1]["score"] < 1
    assert got[2]["labels"] == ""


@pytest.mark.parametrize(("n_words", "percent"), [(3, 90), (5, 80)])
def test_near_copies(docs, rows, run_dir, n_words, percent, monkeypatch):
    monkeypatch.setattr(plain.shingles, "__defaults__", (n_words,))
    got = by_id(near_copies.near_copies(docs, run_dir, n_words, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == plain.near_copies(rows, percent)


def test_repeated_passages(docs, rows, run_dir):
    short = [(i, t if t is None else t[:5000]) for i, t in rows]
    table = docs.selectExpr("doc_id", "left(text, 5000) AS text")
    got = by_id(repeated_passages.drop_repeated_passages(table, run_dir))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
            for i, r in got.items()} == plain.without_repeated_passages(short)


def test_phrase_in_very_many_texts(spark, run_dir):
    # An invented phrase of 70 characters with other text around it in each of 2,500 documents.
    draw = random.Random(6)
    noise = lambda: "".join(draw.choices("abcdefghij ", k=60))
    phrase = "the quick brown fox jumps over the lazy dog while seven wizards watch."
    texts = [(i, noise() + phrase + noise()) for i in range(2500)]
    got = by_id(repeated_passages.drop_repeated_passages(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(4), run_dir))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
            for i, r in got.items()} == plain.without_repeated_passages(texts)
    marks = spark.read.parquet(f"{run_dir}/marks").where("asks").selectExpr("doc_id", "spans", "anchors")
    table = marks.join(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id").toArrow()
    pieces = list(repeated_passages._cut_out(16)(table.combine_chunks().to_batches()))
    # No place has to hold a segment of every document.
    assert sum(len(p) - p["bytes"].null_count for p in pieces) < 1000


def test_crowded_phrase_meets_window_by_window(spark, run_dir, monkeypatch):
    # An invented phrase with other text around it each time, and a passage that stays the same.
    draw = random.Random(8)
    noise = lambda: "".join(draw.choices("abcdefghij ", k=60))
    phrase = "pack my box with five dozen liquor jugs before the sphinx of quartz judges the vow."
    same = "".join(draw.choices("klmnopqrst ", k=200))
    texts = [(i, noise() + phrase + noise() + (same if i % 3 else "")) for i in range(900)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    monkeypatch.setattr(repeated_passages, "CROWDED", 300)
    crowded = repeated_passages.crowded_anchors(table, sum(len(t) for _, t in texts), 16)
    assert 0 < len(crowded) < 10
    got = by_id(repeated_passages.drop_repeated_passages(table, run_dir))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
            for i, r in got.items()} == plain.without_repeated_passages(texts)
    # In the first step no anchor has more segments than a crowded one, as it would without the sample.
    batches = table.toArrow().combine_chunks().to_batches(max_chunksize=90)

    def fullest(apart):
        sent = pa.Table.from_batches(repeated_passages._send(16, apart)(batches)).filter(~pc.field("is_done"))
        return np.unique(repeated_passages._unpacked(sent)[0], return_counts=True)[1].max()

    assert fullest(crowded) <= 300 < fullest(crowded[:0])


def test_maximal_conversations(spark):
    # Invented turns: 2 continues 1, 3 copies 2, 4 differs in its role, 5 has a repeated row and nulls.
    base = [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>"), (300, "user", "bye")]
    table = [(1, *t) for t in base[:2]] + [(c, *t) for c in (2, 3) for t in base]
    table += [(4, 0, "system", "hi"), (5, None, None, None), (5, 0, "user", "x"), (5, 0, "user", "x")]
    df = spark.createDataFrame(table, "conv_id long, turn long, role string, text string")
    got = chat.render_conversations(df).collect()
    assert {r["conv_id"]: r["n_copies"] for r in got} == {2: 2, 4: 1, 5: 1}
    texts = {c: "".join(r["text"] for r in sorted(got, key=lambda r: r["part"]) if r["conv_id"] == c) for c in (2, 5)}
    assert texts[2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"
                        "<|im_start|>user\nbye<|im_end|>\n")
    assert texts[5] == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nx<|im_end|>\n"


def test_conversations_equal_plain_version(spark):
    # Invented dialogues of few different turns: snapshots, copies, forks, missing values, repeated turn numbers.
    draw = random.Random(4)
    logs, table = [], []
    for conv in range(400):
        turns = list(draw.choice(logs)) if logs and draw.random() < 0.7 else []
        turns = turns[:draw.randint(0, len(turns))] if draw.random() < 0.5 else turns
        at = max((t for t, _, _ in turns if t is not None), default=-1)
        for _ in range(draw.choice([0, 1, 2, 5]) or not turns):
            at += draw.choice([0, 1, 1, 1, 300])
            turns.append((draw.choice([None] + [at] * 20), draw.choice(["user", "assistant", "", None]), draw.choice(["a", "b", "", None])))
        logs.append(turns)
        table += [(conv, *t) for t in turns + turns[:draw.randint(0, 1)]]
    df = spark.createDataFrame(table, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.n_copies for r in chat.maximal_conversations(df).collect()}
    assert got == plain.maximal_conversations(table)
    assert 50 < len(got) < 350 and max(got.values()) > 1


def test_flow_serves_overlapping_sources():
    # b has no words of its own and can only use those it shares with a.
    taken = mixture.route({("a",): 100, ("a", "b"): 50}, {"a": 100, "b": 80})
    assert taken == {("a",): 100, ("a", "b"): 80}


def test_capped_targets_share_the_excess():
    targets = mixture.capped_targets({"a": 10, "b": 1000, None: 0}, {"a": 5, "b": 2, None: 1})
    assert targets == {"a": 30.0, "b": 980.0, None: 0.0}


def test_source_mix(docs, run_dir, tmp_path):
    docs = docs.where("coalesce(length(text), 0) < 5000")
    first = by_id(mixture.mix_sources(docs, run_dir))
    assert first == by_id(mixture.mix_sources(docs.repartition(3), str(tmp_path / "again")))
    for source in {r["source"] for r in first.values()}:
        own = [r for r in first.values() if r["source"] == source]
        assert all(0 <= r["repeats"] <= 3 for r in own)
        assert abs(sum(r["size"] * r["repeats"] for r in own) - own[0]["target"]) <= 0.05 * own[0]["target"] + 20


def test_long_document_at_the_cut_is_passed_over(spark, tmp_path):
    # 600 documents of 30 words and one of 18,000, of which half the words are wanted.
    members = spark.createDataFrame([(i, 18_000 if i == 600 else 30, ["a"]) for i in range(601)],
                                    "doc_id long, size long, sources array<string>")
    for seed in range(4):
        got = mixture.select_documents(members, {"a": 17_990}, str(tmp_path / str(seed)), seed).collect()
        assert abs(sum(r["size"] * r["repeats"] for r in got) - 17_990) <= 15
        assert len(got) == 601 and max(r["repeats"] for r in got) == 1


def test_languages_of_unseen_texts(spark):
    draw = random.Random(3)
    words = {"en": "the and with that from have this will your which their",
             "de": "der und mit dass von haben diese wird nicht welche ihre",
             "fr": "les est avec que des avoir cette sera votre quelle leurs",
             "es": "los es con que del tener esta será usted cuál sus"}
    table = [(i, " ".join(draw.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(sorted(words) * 60)]
    table += [(1000, None, "en"), (1001, "12 !?", "en"), (1002, "", None)]
    df = spark.createDataFrame(table, "doc_id long, text string, lang string")
    got = by_id(language.identify(df, language.fit(df.where(~language.held_out()))))
    unseen = by_id(df.where(language.held_out() & ~df.doc_id.isin(1000, 1001, 1002)))
    assert np.mean([got[i]["lang_pred"] == r["lang"] for i, r in unseen.items()]) > 0.95
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    kept = language.with_known_language(df, language.fit(df))
    assert kept.columns == df.columns and kept.count() == 240


def test_texts_without_any_label_stay(spark):
    table = [(1, "some words", None), (2, "12 !?", None), (3, "é", None), (4, None, None), (None, "no id", None)]
    df = spark.createDataFrame(table, "doc_id long, text string, lang string")
    kept = language.with_known_language(df, language.fit(df))
    assert kept.columns == df.columns and {r["text"] for r in kept.collect()} == {"some words", "é", "no id"}


def test_benchmark_leaks(spark):
    items = made_up_texts(30, seed=9)
    items = [(i, t) for i, t in enumerate(items) if 120 < len(t) < 2000 and t not in items[:i]][:6]
    other = made_up_texts(20, seed=10)
    edited = items[1][1][:60] + "zz" + items[1][1][61:]
    texts = [other[0] + " " + items[0][1].upper() + " " + other[1], other[2] + edited, *other[3:], None, "", items[0][1][:30]]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {(0, items[0][0]), (1, items[1][0])} <= pairs
    assert {d for d, _ in pairs} == {0, 1}


def test_quotes_from_benchmark_items_are_found(spark):
    # Invented items of 95 to 900 characters, quoted in part or with an edit every eleven characters.
    draw, texts, quoted = random.Random(4), [], set()
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8)))
    prose = lambda size: " ".join(word() for _ in range(size))[:size].strip()
    items = [(i, prose(size)) for i, size in enumerate((95, 130, 205, 239, 300, 900))]
    for item, text in items:
        quotes = [text[at:at + size] for size in (95, 100, 130, 170) for at in range(0, len(text) - size + 1, 17)]
        for quote in [*quotes, "".join("z" if i % 11 == 5 else c for i, c in enumerate(text))]:
            quoted.add((len(texts), item))
            texts.append(prose(150) + quote + prose(150))
    texts += [prose(2000) for _ in range(50)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == quoted


def test_quality_separates_labelled_kinds(spark, run_dir):
    draw = random.Random(5)
    good, bad = "careful method result measured shows", "click now free win prize"
    texts = [(i, " ".join(draw.choices((good if i % 2 else bad).split() + ["the", "of"], k=40))) for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)] + [(None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    got = by_id(quality.resample(docs, labels, run_dir, share=0.5))
    assert len(got) == 202 and abs(sum(r["is_sampled"] for r in got.values()) - 101) <= 1
    assert all((got[i]["log_ratio"] > 0) == bool(i % 2) for i in range(60, 200))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    fresh = lambda name: str(tmp_path / name)
    for result in (exact_copies.exact_copies(docs, fresh("a")), repeated_lines.drop_repeated_lines(docs),
                   license_scan.scan_licenses(docs), near_copies.near_copies(docs, fresh("b")),
                   repeated_passages.drop_repeated_passages(docs, fresh("c")), chat.render_conversations(chats),
                   mixture.mix_sources(docs, fresh("d")), language.identify(docs, language.fit(docs)),
                   benchmark_leaks.find_leaks(docs, items), quality.resample(docs, labels, fresh("e"))):
        assert result.collect() == []
