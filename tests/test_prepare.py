import pytest
from pyspark.sql import types as T

from lurekit.operators import prepare


def _schema(spec):
    types = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
             "double": T.DoubleType(), "boolean": T.BooleanType()}
    return T.StructType([T.StructField(n, types[t]) for n, t in spec])


@pytest.mark.parametrize(
    "spec, expected",
    [
        ([("text", "string"), ("label", "int")], ("text", "label", "name", "name")),
        ([("v1", "string"), ("v2", "string")], ("v2", "v1", "name", "name")),
        ([(" Body ", "string"), ("CLASS", "string")], (" Body ", "CLASS", "name", "name")),
        ([("email", "string"), ("body", "string"), ("spam", "boolean")], ("body", "spam", "name", "name")),
        ([("id", "long"), ("subject", "string"), ("note", "string"), ("y", "int")], ("subject", "id", "type", "type")),
        ([("text", "string"), ("body", "string"), ("label", "int")], ("body", "label", "name", "name")),
        ([("label", "string"), ("note", "string")], ("note", "label", "type", "name")),
    ],
)
def test_bind_columns(spec, expected):
    assert prepare.bind_columns(_schema(spec)) == expected


@pytest.mark.parametrize("spec", [[("a", "int"), ("b", "double")], [("text", "string"), ("flag", "boolean")]])
def test_bind_columns_fails_listing_columns(spec):
    with pytest.raises(prepare.ColumnBindingError, match=spec[0][0]):
        prepare.bind_columns(_schema(spec))


def test_displaced_column_is_kept(spark):
    df = spark.createDataFrame([("see body", "real text", "1")], "text string, body string, label string")
    out = prepare.standardize(df)
    assert out.columns == ["text_orig", "text", "label"]
    row = prepare.prepare(out).first()
    assert (row.text_orig, row.text, row.label, row.cleaned_text) == ("see body", "real text", 1, "real text")
