"""Toxicity scores, SentencePiece encoding and the whole pipeline."""

from __future__ import annotations

import os
import random

import pytest

from linetally.llm import sentence_pieces, toxicity
from linetally.llm.batches import tokenizer_path

QUIET = "the small boat sails over calm water while birds sing in old trees near our green garden wall".split()


def made_up_documents():
    """Invented texts; those with the made-up insult 'grobnik' in one sentence are labelled toxic."""
    choice = random.Random(8)
    docs, labels = [(0, None), (1, ""), (2, "?!")], [(0, 0), (1, None), (None, 1), (5_000, 1)]
    for number in range(10, 410):
        sentences = [choice.choices(QUIET, k=8) for _ in range(choice.randrange(1, 9))]
        if number % 4 == 0:
            choice.choice(sentences)[3] = "Grobnik"
        docs.append((number, ". ".join(" ".join(words) for words in sentences)))
        labels.append((number, int(number % 4 == 0)))
    return docs, labels


def test_toxic_sentences_are_learned_from_document_labels(spark):
    docs, labels = made_up_documents()
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string")
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id is null or doc_id < 300")
    model = toxicity.learn(frame, labelled)
    found = {row["doc_id"]: row for row in toxicity.score(frame, model).collect()}
    for doc_id, text in docs:
        row = found[doc_id]
        assert 0 <= row["score"] <= 1 and row["predicted"] == ("Grobnik" in (text or ""))
        assert all("Grobnik" in text[span["start"]:span["end"]] for span in row["toxic_sentences"])
        assert bool(row["toxic_sentences"]) == bool(row["predicted"])
    kept = toxicity.remove_toxic(frame, model)
    assert kept.columns == frame.columns
    assert {row["doc_id"] for row in kept.collect()} == {doc_id for doc_id, text in docs if "Grobnik" not in (text or "")}


def test_training_rows_are_bounded_when_ids_repeat(spark):
    docs = spark.range(2_000).selectExpr("id % 3 as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, 0), (1, 0), (2, 5), (9, 1)], "doc_id long, toxic int")
    rows = toxicity.training_rows(docs, labels, max_documents=100, max_chars=100).collect()
    assert sorted(row["toxic"] for row in rows) == [0, 1]


def test_labels_without_a_cause_do_not_hide_the_toxic_word():
    """Features are numbers: 0 and 1 are the toxic word and its stem; a fifth of the toxic labels have no toxic word."""
    choice = random.Random(4)

    def bags(count, toxic):
        for _ in range(count):
            bag = [sorted({choice.randrange(2, 400) for _ in range(8)}) for _ in range(5)]
            if toxic:
                bag[choice.randrange(5)][:0] = [0, 1]
            yield bag

    def scores(bags):
        return [toxicity.noisy_or([model.bias + sum(model.weights[word] for word in words) for words in bag]) for bag in bags]

    model = toxicity.train([*((bag, 1) for bag in bags(240, True)), *((bag, 1) for bag in bags(60, False)),
                            *((bag, 0) for bag in bags(2_700, False))], 512)
    assert sum(score >= 0.7 for score in scores(bags(500, True))) >= 450
    assert sum(score >= 0.7 for score in scores(bags(500, False))) <= 10


def test_toxicity_without_labels_scores_every_row(spark):
    frame = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.learn(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [row["predicted"] for row in toxicity.score(frame, model).collect()] == [0, 0]
    assert toxicity.score(frame.limit(0), model).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    path = tokenizer_path(sentence_pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    choice = random.Random(2)
    parts = ["a", "the", "ing", " ", "   ", "\n", "é", "漢字", "12", "==", "http", "tion", "😀", "\t", "in"]
    texts = [None, "", " ", "x" * 3_000, "word " * 2_000] + ["".join(choice.choices(parts, k=12)) for _ in range(400)]
    docs = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)], "doc_id long, text string, piece_ids int")
    for found in (sentence_pieces.encode_and_decode(docs, path), sentence_pieces.decode(sentence_pieces.encode(docs, path), path)):
        for row in found.collect():
            text = texts[row["doc_id"]] or ""
            assert row["piece_ids"] == library.encode(text) and row["text"] == text
    assert sentence_pieces.encode(docs.limit(0), path).count() == 0


def test_unigram_model_finds_the_best_path(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("▁a", -3, 1), ("b", -2.5, 1), ("a", -2.2, 1), ("ab", -3.1, 1),
                               ("ba", -3.3, 1), ("▁ab", -4.4, 1), ("bab", -5.9, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = sentence_pieces.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = False
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = sentence_pieces.Encoder(sentence_pieces.PieceModel(path))
    choice = random.Random(3)
    texts = ["".join(choice.choices("ab ?é", (9, 9, 4, 1, 1), k=choice.randrange(1, 14))) for _ in range(500)]
    assert sentence_pieces.id_lists(encoder.encode(texts)).to_pylist() == library.encode(texts)
    model.pieces.add(piece="own", score=0, type=sentence_pieces.USER_DEFINED)
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    with pytest.raises(ValueError):
        sentence_pieces.PieceModel(path)


@pytest.fixture(scope="module")
def stages(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], tables).cache())
    return kept


def test_stages_keep_the_columns_and_only_drop_rows(stages):
    for before, after in zip(stages, stages[1:-1]):
        assert after.columns == before.columns
        assert after.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    assert stages[-1].count() == stages[-2].count() > stages[0].count() / 2


def test_pipeline_runs_all_stages(spark, data_root, stages):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(result.select("doc_id").collect()) == sorted(stages[-1].select("doc_id").collect())
