"""Normalisation rules that make the records of different sources comparable.

All rules are built-in Spark expressions and stay inside whole-stage code
generation, except Unicode NFC composition, which Spark lacks and which runs
as a vectorised pandas UDF.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's UDF code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NBSP = "\u00a0"

# Party kinds the master data knows.
PARTY_KINDS = ("person", "org")

# Organisation legal forms (ооо, ао, пао, ип) in Latin letters, dropped before
# names are compared across sources.
ORG_FORMS = ("ooo", "ao", "pao", "ip")

# Cyrillic to Latin transliteration used to compare names across scripts
# (lower-case letters; ё is folded to е before this table applies).
TRANSLIT = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ж": "zh",
    "з": "z", "и": "i", "й": "y", "к": "k", "л": "l", "м": "m", "н": "n",
    "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f",
    "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "",
    "ы": "y", "ь": "", "э": "e", "ю": "yu", "я": "ya",
}


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (e.g. е followed by a combining diaeresis -> ё)."""
    return _nfc_series(s)


def party_key(ext_id: Column | str) -> Column:
    """A source's own key made comparable: trimmed, upper-cased and, when it
    is all digits, without leading zeros (an all-zero id keeps one zero)."""
    t = F.upper(F.trim(F.col(ext_id) if isinstance(ext_id, str) else ext_id))
    return F.when(t.rlike("^[0-9]+$"), F.regexp_replace(t, "^0+(?=[0-9])", "")).otherwise(t)


def norm_status(c: Column | str) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_currency(c: Column | str) -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_op(c: Column | str) -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_kind(c: Column | str) -> Column:
    k = F.lower(F.trim(_c(c)))
    return F.when(k.isin(*PARTY_KINDS), k)


def clean_name(c: Column | str, composed: bool = False) -> Column:
    """NFC, no-break spaces as spaces, white space collapsed, trimmed, lower
    case, ё as е, the quotes « » and " removed.

    ``composed=True`` skips NFC for values already composed upstream.
    """
    v = _c(c) if composed else nfc(_c(c))
    v = F.regexp_replace(v, NBSP, " ")
    v = F.regexp_replace(v, r"\s+", " ")
    v = F.lower(F.trim(v))
    v = F.translate(v, "ё", "е")
    return F.regexp_replace(v, "[«»\"]", "")


def clean_tax_no(c: Column | str) -> Column:
    """Digits only; null unless 10 or 12 digits and not all zeros."""
    d = F.regexp_replace(_c(c), "[^0-9]", "")
    return F.when(F.length(d).isin(10, 12) & ~d.rlike("^0+$"), d)


def clean_email(c: Column | str) -> Column:
    e = F.lower(F.trim(_c(c)))
    return F.when(e != "", e)


def clean_phone(c: Column | str) -> Column:
    """Digits only, a leading 8 or 7 of an 11-digit number dropped; null
    unless ten digits remain."""
    d = F.regexp_replace(_c(c), "[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.rlike("^[78]"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) == 10, d)


def clean_city(c: Column | str) -> Column:
    v = F.regexp_replace(F.trim(_c(c)), "^г\\. ", "")
    v = F.translate(F.lower(v), "ё", "е")
    return F.when(F.trim(v) != "", v)


def balance_text_body(c: Column | str) -> Column:
    """balance_text without spaces and no-break spaces, comma as point."""
    v = F.regexp_replace(_c(c), f"[ {NBSP}]", "")
    return F.translate(v, ",", ".")


def parse_balance(c: Column | str) -> Column:
    """Decimal of a free-text balance (comma decimals, grouping spaces and
    exponents allowed); null when blank or unreadable."""
    body = balance_text_body(c)
    return F.when(body != "", body.try_cast("decimal(18,2)"))


def bad_balance(c: Column | str) -> Column:
    """True when the text was non-blank but could not be read as a number."""
    body = balance_text_body(c)
    return F.coalesce((body != "") & body.try_cast("decimal(18,2)").isNull(), F.lit(False))


def compare_name(cleaned: Column | str) -> Column:
    """A cleaned name reduced for cross-source comparison: transliterated to
    Latin, legal forms and punctuation dropped, spaces collapsed."""
    v = _c(cleaned)
    multi = {k: t for k, t in TRANSLIT.items() if len(t) != 1}
    for src, dst in multi.items():
        v = F.regexp_replace(v, src, dst)
    single = {k: t for k, t in TRANSLIT.items() if len(t) == 1}
    v = F.translate(v, "".join(single), "".join(single.values()))
    forms = "|".join(ORG_FORMS)
    v = F.regexp_replace(v, f"(?<![\\p{{L}}\\p{{N}}])({forms})(?![\\p{{L}}\\p{{N}}])", " ")
    v = F.regexp_replace(v, "[^\\p{L}\\p{N} ]", " ")
    return F.trim(F.regexp_replace(v, " +", " "))
