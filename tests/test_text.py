import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boletim.functions.text import ascii_fold, clean_text, name_key, strip_symbols


def _py_fold(s):
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


def _py_clean(s):
    return re.sub(r"[^A-Za-z0-9\s]", "", _py_fold(s))


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("o")).collect()
    return [r.o for r in sorted(rows, key=lambda r: r.i)]


def test_clean_edge_cases(spark):
    values = ["Ação", "A9/2", "1º", "ﬁm ½", "Straße", None, "", "Saúde / Bem-estar", "ø"]
    assert _apply(spark, clean_text, values) == [
        "Acao", "A92", "1o", "fim 12", "Strae", None, "", "Saude  Bemestar", "",
    ]


def test_fold_keeps_ascii_punctuation(spark):
    values = ["Cálculo II: Fotônica", "a — b", "ﬁ", "½", None]
    assert _apply(spark, ascii_fold, values) == ["Calculo II: Fotonica", "a  b", "fi", "12", None]


def test_strip_symbols_does_not_fold(spark):
    values = ["Ação", "T1/2021-2 (noturno)", "tab\there", None]
    assert _apply(spark, strip_symbols, values) == ["Ao", "T120212 noturno", "tab\there", None]


def test_name_key(spark):
    # Made-up names, retyped with case, blank and accent changes.
    values =["  Dra.  CONCEIÇÃO\tUchôa ", "dra conceicao uchoa"]
    assert _apply(spark, name_key, values) == ["dra conceicao uchoa", "dra conceicao uchoa"]


text_strategy = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x2FFFF), max_size=20
)


@settings(max_examples=30, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=30))
def test_clean_and_fold_agree_with_unicodedata(spark, values):
    assert _apply(spark, clean_text, values) == [_py_clean(v) for v in values]
    assert _apply(spark, ascii_fold, values) == [_py_fold(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_ascii(spark, values):
    once = _apply(spark, clean_text, values)
    assert all(v.isascii() for v in once)
    assert _apply(spark, clean_text, once) == once
