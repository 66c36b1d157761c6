import re

from pyspark.sql import functions as F

from washrank.functions import identifiers
from washrank.functions.identifiers import as_text
from washrank.plans import linking

# (raw, cleaned, label): hand-derived cases of the cleaning cascade.
CASES = [
    ("12345A", "12345A", "5DIGITOS_1LETRA"),
    ("12345a", "12345A", "5DIGITOS_1LETRA"),
    (" 12345-A", "12345A", "5DIGITOS_1LETRA"),
    ("O2345A", "02345A", "5DIGITOS_1LETRA_CORREGIDO_OCR"),
    ("B2345A", "82345A", "5DIGITOS_1LETRA_CORREGIDO_OCR"),
    ("123456789", "123456789", "9DIGITOS"),
    ("12345678O", "123456780", "9DIGITOS_CORREGIDO_OCR"),
    (None, None, "NULO"),
    ("", None, "NULO"),
    ("n/a", None, "NULO"),
    ("--", None, "NULO"),
    (".0", None, "NULO"),
    (" None ", None, "NULO"),
    ("O12345", "O12345", "1LETRA_5DIGITOS"),
    ("A1234O", "A12340", "1LETRA_5DIGITOS_CORREGIDO_OCR"),
    ("B1234S", "81234S", "5DIGITOS_1LETRA_CORREGIDO_OCR"),
    ("123456789.0", "123456789", "9DIGITOS"),
    ("12345.00", "1234500", "GENERICO_NUMERICO"),
    ("12345", "12345", "GENERICO_ALFANUM"),
    ("1234567O", "1234567O", "GENERICO_ALFANUM"),
    ("N / A", "NA", "NO_RECONOCIDO"),
    ("#12345A", "#12345A", "NO_RECONOCIDO"),
    ("\t12345A　", "12345A", "5DIGITOS_1LETRA"),
    ("12 345A", "12345A", "5DIGITOS_1LETRA"),
    ("١٢٣٤٥A", "١٢٣٤٥A", "5DIGITOS_1LETRA"),
    ("POSTE 12345A", "POSTE12345A", "GENERICO_ALFANUM"),
    ("12345\x1cA", "12345A", "5DIGITOS_1LETRA"),
]


def test_cascade_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "code string")
    got = {r["code"]: (r["code_clean"], r["code_format"]) for r in linking.clean_id_column(df, "code").collect()}
    for raw, clean, label in CASES:
        assert got[raw] == (clean, label), raw


def test_counts_by_format(spark):
    typed = ["70615K", "7061-5k", "7O615K", "204690031", "20469003I", "2046.90031", "  ", "None"]
    df = linking.clean_id_column(spark.createDataFrame([(v,) for v in typed], "code string"), "code")
    counts = {r[0]: r[1] for r in df.groupBy("code_format").count().collect()}
    assert counts == {
        "5DIGITOS_1LETRA": 2,
        "5DIGITOS_1LETRA_CORREGIDO_OCR": 1,
        "9DIGITOS": 2,
        "9DIGITOS_CORREGIDO_OCR": 1,
        "NULO": 2,
    }
    assert df.select("code_clean").dropna().distinct().count() == 2


def test_numbers_read_as_floats(spark):
    df = spark.createDataFrame([(123456789.0,), (12345.5,)], "code double")
    text = df.select(as_text(F.col("code"), df.schema["code"].dataType).alias("code"))
    got = sorted(r[0] for r in linking.clean_id_column(text, "code").select("code_clean").collect())
    assert got == ["123455", "123456789"]


def test_first_column_wins_even_unrecognised(spark):
    df = spark.createDataFrame([("#1", "12345A"), (None, "12345a"), (None, None)], "code string, alt_code string")
    rows = linking.resolve_ids(df, ("code", "alt_code")).select("resolved_id", "id_source", "id_format", "has_id").collect()
    assert [tuple(r) for r in rows] == [
        ("#1", "code", "NO_RECONOCIDO", True),
        ("12345A", "alt_code", "5DIGITOS_1LETRA", True),
        (None, None, "NULO", False),
    ]


def test_bridge_and_attach(spark):
    poles = spark.createDataFrame([("12345A",), ("12345-a",), (None,)], "code string")
    bridge = linking.canonical_ids(poles)
    assert [tuple(r) for r in bridge.collect()] == [("12345A", "12345A")]
    events = spark.createDataFrame([(1, "12345a"), (2, "99999X"), (3, None), (3, None)], "wash_id long, code string")
    linked = linking.attach_asset_id(linking.resolve_ids(events, ("code",)), bridge)
    got = sorted((r["wash_id"], r["asset_id"]) for r in linked.collect())
    assert got == [(1, "12345A"), (2, None), (3, None), (3, None)]


def test_cleaning_makes_methods_small_enough_to_be_compiled(spark, capsys):
    """The JVM only interprets methods of more than 8000 bytes."""
    washes = spark.range(3).selectExpr("id AS wash_id", "string(id) AS code", "string(id) AS alt_code")
    linking.resolve_table(washes, "washes").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000


def test_plain_identifiers_are_cleaned_like_others(spark):
    rows = [("ab12", "AB12"), ("NaN", None), ("none", None), ("0", "0"), ("1.0", "1"), ("ab\n", "AB"), ("é1", "É1"), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "raw string, want string")
    assert df.filter(~identifiers.normalize_id(F.col("raw")).eqNullSafe(F.col("want"))).count() == 0


def test_rows_of_a_busy_pole_are_not_sorted_to_link_them(spark, capsys):
    register = spark.createDataFrame([("12345A", None)], "code string, alt_code string")
    events = spark.createDataFrame([("12345A",)] * 3, "code string")
    linking.attach_asset_id(linking.resolve_ids(events, ("code",)), linking.canonical_ids(register)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
