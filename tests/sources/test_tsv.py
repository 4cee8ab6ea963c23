"""Round-trip tests for headerless TSV files."""

import math
from datetime import date
from itertools import product

from polypin.sources.tsv import QUOTED, read_tsv, save_tsv, write_tsv
from tests.support.compare import assert_result, read_tsv_rows
from tests.support.frames import frame


def test_special_characters_round_trip(spark, tmp_path):
    characters = '\\\t\n\r"Nnt/ é'
    texts = [
        None,
        *("".join(text) for n in range(4) for text in product(characters, repeat=n)),
    ]
    input_rows = [(text, n, text) for n, text in enumerate(texts)]
    schema = "first string, id int, last string"
    assert_result(
        save_tsv(frame(spark, schema, input_rows), str(tmp_path)), schema, input_rows
    )
    assert [len(fields) for fields in read_tsv_rows(tmp_path)] == [3] * len(input_rows)


def test_numbers_and_dates_round_trip_exactly(spark, tmp_path):
    schema = "id bigint, value double, day date, flag boolean"
    input_rows = [
        (2**63 - 1, 0.1 + 0.2, date(1753, 5, 1), True),
        (-1, 5e-324, None, False),
        (None, math.nextafter(180, 0), date(2024, 2, 29), None),
    ]
    write_tsv(frame(spark, schema, input_rows), str(tmp_path))
    assert_result(read_tsv(spark, str(tmp_path), schema), schema, input_rows)


def test_read_without_schema_uses_default_column_names_and_infers_types(
    spark, tmp_path
):
    input_rows = [("a\tb", 1, 0.5), (None, None, -2.0)]
    write_tsv(
        frame(spark, "name string, id int, lat double", input_rows), str(tmp_path)
    )
    assert_result(
        read_tsv(spark, str(tmp_path)), "_c0 string, _c1 int, _c2 double", input_rows
    )


def test_empty_table_preserves_partition_columns(spark, tmp_path):
    schema = "res int, name string"
    assert_result(
        save_tsv(frame(spark, schema, []), str(tmp_path), ["res"]), schema, []
    )


def test_nested_values_round_trip(spark, tmp_path):
    schema = "id int, tags array<struct<name: string>>"
    input_rows = [(1, [{"name": 'a"\t'}]), (2, None)]
    assert_result(
        save_tsv(frame(spark, schema, input_rows), str(tmp_path)), schema, input_rows
    )


def test_quoted_dialect_is_compatible_with_spark_csv(spark, tmp_path):
    texts = [
        None,
        *("".join(text) for n in range(4) for text in product('\\\t"N é', repeat=n)),
    ]
    schema = "first string, id int, last string"
    df = frame(spark, schema, [(text, n, text) for n, text in enumerate(texts)])
    trimmed = [(text or "").strip(" \t") or None for text in texts]
    expected = [(text, n, text) for n, text in enumerate(trimmed)]

    assert_result(save_tsv(df, f"{tmp_path}/ours", dialect=QUOTED), schema, expected)
    assert_result(
        spark.read.csv(f"{tmp_path}/ours", schema, sep="\t"), schema, expected
    )
    df.write.csv(f"{tmp_path}/sparks", sep="\t")
    assert_result(
        read_tsv(spark, f"{tmp_path}/sparks", schema, QUOTED), schema, expected
    )
