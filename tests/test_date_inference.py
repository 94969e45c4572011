"""Guessing a date column's format from its first value."""

from fixtures import source_frames
from retailstar.operators.cleaning import payments_spec
from retailstar.operators.date_inference import first_value, infer_format
from retailstar.operators.rules import clean_records


def test_first_value_and_format(spark):
    raw = source_frames(spark)
    assert first_value(raw["customers"], "created_at") == "2024-01-05"
    assert infer_format(raw["customers"], "2024-01-05") == "yyyy-MM-dd"
    assert infer_format(raw["orders"], "02/03/2025") == "MM/dd/yyyy"
    assert infer_format(raw["orders"], "broken-date") is None
    assert infer_format(raw["orders"], None) is None


def test_inferred_format_gives_null_for_other_formats(spark):
    raw = source_frames(spark)
    fmt = infer_format(raw["payments"], first_value(raw["payments"], "payment_timestamp"))
    assert fmt == "yyyy-MM-dd HH:mm:ss"
    kept = {r.payment_id: r.payment_timestamp for r in clean_records(raw["payments"], payments_spec(fmt)).collect()}
    assert kept[204] is None and kept[200] is not None
    mixed = {r.payment_id: r.payment_timestamp for r in clean_records(raw["payments"], payments_spec(None)).collect()}
    assert mixed[204] is not None
