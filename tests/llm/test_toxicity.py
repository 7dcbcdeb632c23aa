import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelift.llm.deobfuscation import CharacterModel
from stagelift.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from tests.llm.corpus import collect_by_doc_id, documents, make_labels, generate_prose

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]

# Synthetic obfuscations.
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "l0s3r": "loser",
    "worthle$$": "worthless",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "s-t-u-p-1-d": "stupid",
    "stuuuupiiid": "stupid",
    "foooool": "fool",
    "worthlesssss": "worthless",
    "l00000ser": "loser",
}


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed).split()
    for index in rng.sample(range(0, len(words), 2), 3):
        words[index] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n, INSULTS) if n % 4 == 0 else generate_prose(n)
        for n in range(200)
    ]
    labels_df = make_labels(
        spark, "toxic", [(n, int(n % 4 == 0)) for n in range(160)] + [(170, None)]
    )
    return fit_toxicity_model(documents(spark, texts), labels_df)


def restore_texts(model, *texts: str) -> list[str]:
    return model.characters.restore(pa.array(texts, pa.string()))[
        "restored_text"
    ].to_pylist()


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words_in_place(model, disguise):
    word = OBFUSCATIONS[disguise]
    assert restore_texts(model, disguise, f"Été {disguise}, ba.") == [
        word,
        f"Été {word}, ba.",
    ]


# Synthetic obfuscations.
@pytest.mark.parametrize(
    "disguise, word",
    [
        ("stuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("id iot", "idiot"),
        ("stu-pid", "stupid"),
        ("wor th - less", "worthless"),
        ("i. d. i. o. t", "idiot"),
        ("i  d  i  o  t", "idiot"),
    ],
)
def test_restores_words_with_doubled_letters_or_separators(model, disguise, word):
    assert restore_texts(model, disguise, f"Ba {disguise} ke mi.") == [
        word,
        f"Ba {word} ke mi.",
    ]


def test_decode_finds_best_candidate_despite_unlikely_prefix():
    # Synthetic counts: "uu" is the rarest vowel pair, but the only one followed by "x".
    counts = {" ": 5000, " uux": 1, " uux ": 1} | {
        f" {vowel}": 1000 for vowel in "aeiou"
    }
    counts |= {
        f" {first}{second}": 200 for first, second in product("aeiou", repeat=2)
    } | {" uu": 1}
    assert CharacterModel(counts, 5).decode("**x") == "uux"


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        generate_prose(1),
        "Ba ke! In 2024, 3 + 4 = 7 * 1.",
        "1 2 3 4",
        "",
        "😀 日本語",
    ]
    assert restore_texts(model, *texts) == texts


@settings(max_examples=150)
@given(st.lists(st.text("aaioé1$!* .\n", max_size=16), max_size=4))
def test_deobfuscation_is_independent_of_batching(model, texts):
    assert restore_texts(model, *texts) == [
        restore_texts(model, text)[0] for text in texts
    ]


def test_drops_unseen_toxic_texts_with_or_without_obfuscation(spark, model):
    texts = [generate_prose(n) for n in range(1000, 1030)] + [None, ""]
    texts += [
        generate_toxic_text(n, INSULTS if n % 2 else list(OBFUSCATIONS))
        for n in range(1000, 1040)
    ]
    assert (
        collect_by_doc_id(drop_toxic(documents(spark, texts), model), "text")
        == texts[:32]
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    prefix = generate_prose(5, 20_000)
    docs_df = documents(spark, [prefix, prefix + " idiot loser" * 500])
    clean_score, toxic_score = collect_by_doc_id(with_toxicity(docs_df, model), "score")
    assert clean_score < 0.1 and toxic_score > 0.9


def test_word_repetition_does_not_change_toxicity_score(model):
    # The insults and word repetitions are synthetic test data.
    texts = ["idiot", generate_toxic_text(1000, INSULTS)]
    repeated_texts = [
        "".join(f"{word} " * 500 for word in text.split()) for text in texts
    ]
    base_scores, repeated_scores = (
        model.score(pa.array(batch))["score"] for batch in (texts, repeated_texts)
    )
    assert repeated_scores == pytest.approx(base_scores) and min(repeated_scores) > 0.5


@pytest.mark.parametrize("place", [0, 290, 10_007, 20_000])
def test_detects_toxic_passage_anywhere_in_long_text(model, place):
    # The toxic passage is synthetic test data.
    words = generate_prose(5, 20_000).split()
    passage = " ba ke ".join(INSULTS * 2)
    texts = [" ".join(words), " ".join([*words[:place], passage, *words[place:]])]
    clean_score, toxic_score = model.score(pa.array(texts))["score"]
    assert clean_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_drops_no_documents(spark, label):
    docs_df = documents(spark, [generate_toxic_text(n, INSULTS) for n in range(5)])
    model = fit_toxicity_model(
        docs_df, make_labels(spark, "toxic", [(n, label) for n in range(5)])
    )
    assert drop_toxic(docs_df, model).count() == 5
