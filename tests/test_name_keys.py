"""Phonetic keys, initials and mark stripping for names outside plain ASCII; the score of pairs."""

import math

import pytest
from pyspark.sql import functions as F
from shelfmark.functions.text import fold_diacritics
from shelfmark.operators import linkage, names


def test_initials_skip_empty_words(spark):
    df = spark.createDataFrame([("Іван -",), ("Jean-Paul Marie",), ("- -",)], "g string")
    assert [r[0] for r in df.select(names.initials_of(F.col("g"))).collect()] == ["І.", "J.-P. M.", ""]


def test_all_marks_are_stripped_but_those_of_cyrillic_letters(spark):
    df = spark.createDataFrame([("ả",), ("Йё Ї",), ("é̉x",)], "t string")
    assert [r[0] for r in df.select(fold_diacritics("t")).collect()] == ["a", "Йё Ї", "ex"]


def test_score_adds_the_log_ratios(spark):
    rates = [(f, lv, 0.8 if lv == max(levels) else 0.1, 0.05) for f, levels in linkage.LEVELS.items() for lv in levels]
    m_u = spark.createDataFrame(rates, "field string, level int, m double, u double")
    pairs = spark.createDataFrame([(1, 4, -1, 2, 0, 0.01, None)],
                                  "lv_isni int, lv_name int, lv_roman int, lv_birth int, lv_death int, tf_full_name_l double, tf_roman_l double")
    row = linkage.with_weights(pairs, m_u, 0.2).first()
    want = math.log2(0.25) + math.log2(16) + math.log2(80) + 0 + math.log2(16) + math.log2(2)
    assert row.weight == pytest.approx(want)
    assert row.probability == pytest.approx(2**want / (1 + 2**want))
    for prior in (0, None):
        assert linkage.with_weights(pairs, m_u, prior).first().probability < row.probability
