import pytest

from wordrank.operators.frequencies import tokenize, word_frequencies

CASES = [
    ("a b a", ["a", "b", "a"]),
    (" a\tb\fc\rd\ne  ", ["a", "b", "c", "d", "e"]),
    ("The the the,", ["The", "the", "the,"]),
    ("a\x0bb c\xa0d", ["a\x0bb", "c\xa0d"]),
    ("of off turn", ["of", "off", "turn"]),
    ("größe été", ["größe", "été"]),
    ("x\u200by \u3000z", ["x\u200by", "\u3000z"]),
    (" \t ", []),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_tokenize_cases(spark, text, expected):
    df = spark.createDataFrame([(0, text)], "line_id long, text string")
    rows = tokenize(df, keep=["line_id"], position=True).orderBy("pos").collect()
    assert [r.word for r in rows] == expected
    assert [r.pos for r in rows] == list(range(len(expected)))


def test_counts_keep_case_and_repeats(spark):
    df = spark.createDataFrame([("a b a",), ("A a\ta",), (None,), ("",)], "text string")
    got = {r.word: r.cnt for r in word_frequencies(df).collect()}
    assert got == {"a": 4, "b": 1, "A": 1}


def test_composed_and_decomposed_accents_are_different_words(spark):
    # "é" written as one code point and as "e" followed by a combining accent.
    df = spark.createDataFrame([("\u00e9 e\u0301 \u00e9",)], "text string")
    got = {r.word: r.cnt for r in word_frequencies(df).collect()}
    assert got == {"\u00e9": 2, "e\u0301": 1}
