"""Money and count parsing against a plain-Python model of the rules, on generated texts."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from paymart.functions import normalize_category, parse_count, parse_locale_amount

_WS = " \t\n\r\x0b\x0c"


def model_amount(text):
    if text is None:
        return None
    t = "".join(ch for ch in text if ch not in "." + _WS).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(value) >= Decimal("1e16") else value


def model_count(text):
    if text is None:
        return None
    t = text.strip(_WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = int(t.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def _texts(seed: int, n: int, alphabet: str, max_len: int = 24):
    rng = random.Random(seed)
    out = [None, "", " "]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, max_len))))
    # Well-formed values in both styles, with padding, signs and very long integer parts.
    for _ in range(n // 2):
        whole = rng.randint(0, 10 ** rng.randint(1, 19))
        cents = rng.randint(0, 999)
        grouped = f"{whole:,}".replace(",", ".")
        out.append(f"{rng.choice(['', ' ', '-', '+'])}{grouped},{cents:0{rng.randint(1, 3)}d}{rng.choice(['', ' ', chr(9)])}")
    return out


def test_amount_parser_matches_model(spark):
    texts = _texts(7, 1500, "0123456789.,, -+\t ab")
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_locale_amount("v")).collect()]
    for text, value in zip(texts, got):
        assert value == model_amount(text), repr(text)


def test_count_parser_matches_model(spark):
    texts = _texts(11, 1500, "0123456789. -+\t\n,x")
    texts += [str(2**63 - 1), str(-(2**63)), str(2**63), "00042", "-0", "+0.0"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_count("v")).collect()]
    for text, value in zip(texts, got):
        assert value == model_count(text), repr(text)


def test_category_normalization_matches_model(spark):
    mapping = {"NÃO INFORMADO": "NOT INFORMED", "NAO INFORMADO": "NOT INFORMED", "NÃO DISPONÍVEL": "NOT AVAILABLE",
               "NAO DISPONIVEL": "NOT AVAILABLE", "NÃO SE APLICA": "NOT APPLICABLE", "NAO SE APLICA": "NOT APPLICABLE"}

    def model(text):
        if text is None:
            return "NOT INFORMED"
        u = text.strip(" ").upper()
        return "NOT INFORMED" if u == "" else mapping.get(u, u)

    rng = random.Random(3)
    words = ["não", "nao", "NÃO", "informado", "disponível", "disponivel", "se", "aplica", "sul", "Sudeste", "chave", "\t", " "]
    texts = [None] + [" " * rng.randint(0, 2) + " ".join(rng.choice(words) for _ in range(rng.randint(1, 3))) + " " * rng.randint(0, 2) for _ in range(800)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(normalize_category(F.col("v"))).collect()]
    for text, value in zip(texts, got):
        assert value == model(text), repr(text)
