"""Languages, tokens, source mixing and the stages of the corpus pipeline."""

from __future__ import annotations

import math
import os
import random
import time
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from fintally.llm.jobs import TOKEN_MODEL, cyclic_weights
from fintally.llm.language_id import identify_languages, score_texts, train
from fintally.llm.source_mixing import plan_mix, take_copies
from fintally.llm.subword_tokens import decoded, encode_texts, load_codec
from fintally.sources.tables import read_table

ODD_TEXTS = [None, "", " ", "  two", "a  b", "trail ", "\n", "a\x00b", "日本語 テキスト", "é e\u0301", "x" * 5000,
             "long text " * 300, " lead and  gaps " * 200]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_MODEL)


@pytest.mark.parametrize("chunk_chars", [7, 100, 1 << 16])
def test_tokens_are_those_of_the_library(spark, model_file, chunk_chars):
    """However small the chunks are into which long texts are cut."""
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string")
    codec = load_codec(spark, model_file)
    got = (encode_texts(docs, codec, chunk_chars=chunk_chars)
           .select("doc_id", "text", "tokens", decoded(F.col("tokens"), codec)).collect())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert len(got) == len(ODD_TEXTS)
    for i, text, ids, back in got:
        assert text == ODD_TEXTS[i] == back
        assert ids == (None if text is None else library.encode(text))


def test_one_long_row_takes_seconds(spark, model_file):
    texts = [" " * 5_000_000, "a" + " " * 3_000_000 + "b c", "word " * 600_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "_key int, text string")
    codec, start = load_codec(spark, model_file), time.monotonic()
    got = encode_texts(docs, codec).select("_key", "text", decoded(F.col("tokens"), codec)).collect()
    assert time.monotonic() - start < 60 and len(got) == 3 and all(text == back for _, text, back in got)


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    guessed = identify_languages(docs.where(held_out), train(docs.where(~held_out)))
    rows = [r for r in guessed.collect() if r.lang and r.text]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def slow_code_length(known: bytes, text: bytes) -> float:
    """Bits that a text takes under the statistics of another one, worked out byte by byte from the definition."""
    known, text = b"   " + known.lower(), b"   " + text.lower()
    followers: dict[bytes, dict[int, int]] = {}
    for i in range(3, len(known)):
        for order in range(4):
            own = followers.setdefault(known[i - order:i], {})
            own[known[i]] = own.get(known[i], 0) + 1
    bits = 0.0
    for i in range(3, len(text)):
        for order in (3, 2, 1, 0):
            own = followers.get(text[i - order:i])
            if own is None:
                continue
            total = sum(own.values()) + len(own)
            if text[i] in own:
                bits += math.log2(total / own[text[i]])
                break
            bits += math.log2(total / len(own))
        else:
            bits += 8
    return bits


def test_scores_are_exact_code_lengths(spark):
    known = {"en": "the cat and the dog sat on the mat", "de": "der hund und die katze saßen da", "xx": "aaaa aba"}
    model = train(spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(known.items())],
                                        "doc_id int, text string, lang string"))
    texts = ["the", "und da", "Katze", "ab", "日本 x", "hat der dog", "zzzz q"]
    for text, (lang, score) in zip(texts, score_texts(texts, model), strict=True):
        bits = {lang: slow_code_length(own.encode(), text.encode()) for lang, own in known.items()}
        assert bits[lang] <= min(bits.values()) + 0.1
        assert score == pytest.approx(1 / sum(2 ** (bits[lang] - own) for own in bits.values()), abs=0.02)


def test_two_hundred_languages(spark):
    """Every language has an alphabet of its own, made up for the test; the model grows with what was seen, not with its square."""
    alphabets = {f"l{i:03}": [chr(0x4E00 + 40 * i + k) for k in range(40)] for i in range(200)}
    draw = random.Random(1)
    rows = [(lang, " ".join("".join(draw.choices(letters, k=4)) for _ in range(100))) for lang, letters in alphabets.items()]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("doc_id", F.monotonically_increasing_id())
    model = train(docs)
    assert sum(table.nbytes for tree in model.trees for order in tree for table in order) < 200 * 50_000
    asked = docs.select("lang", F.substring("text", 50, 40).alias("text"))
    assert identify_languages(asked, model).where("lang = lang_pred").count() == 200


def test_languages_of_odd_texts(spark):
    known = [(i, text, lang) for i, (text, lang) in enumerate(
        [("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de"), (None, "en"), ("?", None)])]
    model = train(spark.createDataFrame(known, "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([(None, 1), ("", 1), ("12 !?", 1), ("und der hund", 1), ("the dog " * 99999, 1)],
                                  "text string, score int")
    assert [r.lang_pred for r in identify_languages(asked, model).collect()] == ["und", "und", "und", "de", "en"]
    nothing = train(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(asked, nothing).collect()} == {"und"}


def test_rare_scripts_are_told_apart(spark):
    """However many other bytes are more frequent."""
    plain = " ".join(f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz0123456789" for b in "abcdefghijklmnopqrstuvwxyz.,:;?!") * 9
    known = [(1, plain, "en"), (2, "то је била једна кућа поред реке и њена врата", "sr"),
             (3, "це була одна хата біля річки та її двері", "uk"), (4, "това беше една къща до реката и вратата й", "bg")]
    model = train(spark.createDataFrame(known, "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([("једна врата",), ("одна річка біля хати",), ("къщата беше до вратата",), ("ab cd ef gh ij 日",)],
                                  "text string")
    assert [r.lang_pred for r in identify_languages(asked, model).collect()] == ["sr", "uk", "bg", "en"]


def test_source_mix(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "B", None, "tiny"] if i < 40 else ["a", "b", "B", None]),
             draw.choice([None, "", "w " * draw.randrange(1, 400)])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    weights = cyclic_weights(docs)
    order = ["B", "a", "b", "tiny", None]
    assert {r.source: r.weight for r in weights.collect()} == {s: k % 3 + 1 for k, s in enumerate(order)}
    plan = plan_mix(docs, weights)
    mixed = plan.collect()
    size = {i: len((text or "").split()) for i, _, text in rows}
    total = {s: sum(size[i] for i, source, _ in rows if source == s) for s in order}
    share, target = 0.0, dict.fromkeys(order, 0.0)
    for _ in order:  # share again what sources at three times their size leave
        full = {s for k, s in enumerate(order) if share * (k % 3 + 1) > 3 * total[s]}
        share = ((sum(total.values()) - sum(3 * total[s] for s in full))
                 / sum(k % 3 + 1 for k, s in enumerate(order) if s not in full))
        target = {s: min(3.0 * total[s], share * (k % 3 + 1)) for k, s in enumerate(order)}
    assert len(mixed) == len(rows) and all(r.size == size[r.doc_id] and 0 <= r.copies <= 3 for r in mixed)
    for s in order:
        own = [r for r in mixed if r.source == s]
        assert own[0].source_size == total[s] and own[0].target == pytest.approx(target[s])
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= 400
    assert {tuple(r) for r in plan_mix(docs, weights).collect()} == {tuple(r) for r in mixed}
    assert take_copies(docs, plan).count() == sum(r.copies for r in mixed)


def test_pipeline_stages_on_odd_rows(spark):
    """Empty tables, and NULLs and repeated rows, pass through every stage."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    words = "the quick brown fox jumps over a lazy dog".split()
    rows = [(i, " ".join(random.Random(i // 2).choices(words, k=30)), "en", None if i % 3 else "s", 9) for i in range(40)]
    rows += [rows[0], (90, None, None, None, None), (91, "", "en", "s", 0), (92, "?!", "en", "s", 2)]
    for table in (spark.createDataFrame([], schema), spark.createDataFrame(rows, schema)):
        docs = table
        for name, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, "")
            assert docs.columns == table.columns, name
        kept = {r.doc_id for r in docs.collect()}
        assert kept == ({i for i in range(0, 40, 2)} if table.count() else set())
        mixed = corpus_pipeline.mix_by_source(spark, table, "")
        assert mixed.columns == table.columns
        tokens = corpus_pipeline.tokenize(spark, mixed, "")
        assert tokens.columns == [*table.columns, "tokens"] and tokens.count() == mixed.count()


COPIES = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices("the quick brown fox jumps over a lazy dog".split(), k=30))


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_each_text(spark, stage):
    """Also of a table that was loaded twice, and if another text uses the id of a copy."""
    rows = [(i, made_up_text(i), "en", "s", 9) for i in range(9)] * 2 + [(5, made_up_text(2), "en", "s", 9)]
    got = stage(spark, spark.createDataFrame(rows, COPIES), "").collect()
    assert sorted(tuple(r) for r in got) == rows[:9]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_documents_without_an_id_stay(spark, stage):
    """Unless a document with an id has the same text."""
    rows = [(i, made_up_text(text), "en", "s", 9) for i, text in [(None, 1), (None, 2), (None, 2), (None, 3), (7, 3)]]
    got = stage(spark, spark.createDataFrame(rows, COPIES), "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], rows[1], rows[4]]))


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some text", None, "s", 9), (2, None, None, "s", 0), (3, "12 ?!", None, "s", 5), (4, "日本", None, "s", 2)]
    got = corpus_pipeline.drop_unreadable(spark, spark.createDataFrame(rows, COPIES), "").collect()
    assert sorted(tuple(r) for r in got) == [rows[0], rows[3]]


def test_mix_counts_rows_without_an_id(spark):
    """Three equal sources with weights 1, 2 and 3."""
    rows = [(None if i % 2 else 7, f"{made_up_text(i)}", "en", source, 9) for source in "abc" for i in range(100)]
    got = corpus_pipeline.mix_by_source(spark, spark.createDataFrame(rows, COPIES), "").groupBy("source").count().collect()
    assert dict(got) == {"a": pytest.approx(50, abs=1), "b": pytest.approx(100, abs=1), "c": pytest.approx(150, abs=1)}


def test_stages_keep_columns_of_any_name(spark):
    names = ["_id", "_row", "_key", "_host", "row", "group", "id", "copies"]
    schema = COPIES + "".join(f", {name} int" for name in names)
    docs = spark.createDataFrame([(i, made_up_text(i), "en", "s", 9, *range(8)) for i in range(30)], schema)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert {tuple(r) for r in docs.select(*names).collect()} == {tuple(range(8))}, name


def test_whole_pipeline(spark, model_file, tmp_path):
    """Copies, near copies and unreadable texts go; one source is left, so every other document stays once."""
    long = [" ".join(f"{word}{i}" for word in made_up_text(i).split() * 40) for i in range(12)]
    rows = [(i, text, "en", "s", 9) for i, text in enumerate(long)] + [
        (20 + i, text.replace(" ", "\n", 3), "en", "s", 9) for i, text in enumerate(long)]
    rows += [(40, long[3].upper(), "en", "s", 9), (41, "12 ?!", "en", "s", 9), (42, None, None, None, None)]
    spark.createDataFrame(rows, COPIES).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.text, r.tokens) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert got == {i: (text, library.encode(text)) for i, text in enumerate(long)}
