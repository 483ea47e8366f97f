"""Tokenisation round trips, and models on made-up labelled texts."""

from __future__ import annotations

import gc
import os
import random
import weakref

import numpy as np
import pyarrow as pa

from jobscope.llm.language import fit_language_model, identify_languages, marginals, train_language_model
from jobscope.llm.packing import Limits, pack_documents, word_ids
from jobscope.llm.pieces import Normalizer, decode_pieces, encode_pieces
from jobscope.llm.toxicity import fit_toxicity_model, score_toxicity, train_toxicity_model

from .conftest import sentence


def test_packing(docs, texts, no_docs, repeated_docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    limits = Limits(tokens=256, segments=3, loss_tokens=200)
    rows = pack_documents(docs.withColumn("quiet", docs["doc_id"]), path, limits, prompt_chars="quiet").collect()
    for i, text in texts:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 256 and len(own) <= 3 and sum(r.loss_tokens for r in own) <= 200
    assert pack_documents(no_docs, path).count() == 0 and pack_documents(repeated_docs, path).count() == 4


def test_word_ids(tokenizers):
    ids = word_ids(os.path.join(tokenizers, "word_bpe_49k.json"))
    words, asked = ["It's", "", "Straße,", "12ab", "漢字", "It's", "x--y..."], []
    encode, ids.encode = ids.encode, lambda units: asked.append(units) or encode(units)
    (found, lengths), (again, _) = ids(pa.array(words)), ids(words)
    assert found.tolist() == again.tolist() and lengths.sum() == len(found) and lengths[1] == 0
    assert asked == [list(dict.fromkeys(words))]
    # The words that a task has seen don't outlive it.
    left = weakref.ref(ids)
    del ids, encode
    gc.collect()
    assert left() is None


def test_pieces(docs, texts, no_docs, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, path), path).collect()}
    for i, text in texts:
        pieces = library.encode(text or "", return_type="proto").pieces
        assert found[i].ids == [p.id for p in pieces]
        spans = list(zip(found[i].starts, found[i].ends))
        # Of a character written as several byte pieces, the library gives all bytes to the last piece.
        assert all(own == (p.begin, p.end) for own, p in zip(spans, pieces) if not library.is_byte(p.id))
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert found[i].text == library.decode(found[i].ids)
    assert encode_pieces(no_docs, path).count() == 0


def test_character_map_normalises_like_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    for squeeze in (True, False):
        library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
        proto = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
        own = Normalizer(proto.normalizer_spec)
        for text in ("", "  ﬁ  Å① ", "ｶﾞ　x\t\ny", "é́ ½", "plain words"):
            normal, source = own(text)
            assert normal == library.normalize(text) and len(source) == len(normal.encode()) + 1 and (np.diff(source) >= 0).all()


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    total = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        total[np.arange(5), path] += np.exp(scores[np.arange(5), path].sum() + moves[path[:-1], path[1:]].sum())
    found, _ = marginals(scores, np.zeros(5, int), moves)
    assert np.allclose(found, total / total.sum(axis=1, keepdims=True))


def test_language_labels(spark, docs, no_docs):
    """Two made-up languages with letters of their own; some held-out texts switch between them."""
    rng = random.Random(2)
    make = lambda lang, n: sentence(rng, n, "aeioklm" if lang == "aa" else "rstuvwy")
    rows = [(i, make(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = make("aa", 20) + " " + make("bb", 8)
    new = [(1, make("aa", 9)), (2, make("bb", 9)), (3, mixed), (4, None), (5, "12 !?")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "aa", "und", "und"]
    assert [(r.first_word, r.n_words, r.lang) for r in found[3].runs] == [(0, 20, "aa"), (20, 8, "bb")]
    assert identify_languages(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, fit_language_model([], [])).collect()} == {"und"}


def test_toxicity(spark, docs, no_docs):
    """Made-up insults stand for toxic words."""
    rng = random.Random(4)
    insults = ["zorgface", "blugbrain", "krumphead"]
    text = lambda toxic: sentence(rng, 30) + " " + " ".join(rng.sample(insults, 2) if toxic else []) + " " + sentence(rng, 10)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(frame.drop("toxic"), frame.drop("text"), usable=frame["doc_id"] < 300)
    found = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    assert np.mean([found[i].predicted == toxic for i, _, toxic in rows if i >= 300]) > 0.95
    assert score_toxicity(no_docs, model).count() == 0 and score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    assert fit_toxicity_model([], []).bias < 0


def test_texts_without_a_letter(spark):
    """A combining mark alone is no word, so there is nothing to tell a language from."""
    model = fit_language_model(["one two three four"] * 5 + ["eins zwei drei vier"] * 5, ["en"] * 5 + ["de"] * 5)
    rows = spark.createDataFrame([(1, "́"), (2, "12 ́́ !"), (3, None), (4, "dréi vier")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.n_words) for r in identify_languages(rows, model).collect()}
    assert found == {1: ("und", 0), 2: ("und", 0), 3: ("und", 0), 4: ("de", 2)}
