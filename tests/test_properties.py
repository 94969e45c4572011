"""Random odd inputs: Spark cleaning equals the SQL rules, counts reconcile,
and the fan-out order count equals the literal three-table join."""

import duckdb
import pandas as pd
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from compare import diff
from retailstar.operators import cleaning, reports, warehouse
from retailstar.plans import duckdb_sql as sql

ID = st.sampled_from(["1", "2", "3", "2.0", "", "N/A", None, " 4", "x"])
EMAIL = st.sampled_from(["a@x.org", " A@X.org ", "b@x.org", "", "nan", None, "　", "c@x.org\u001f"])
PHONE = st.sampled_from(["+7 900 1", "UNKNOWN", " UNKNOWN ", "+7", "<NA>", None, "8 (9) 1"])
DATE = st.sampled_from(["2024-01-05", "2024-1-5", "2025-99-99", "31.02.2024", None, "2024-02-29"])
TIME = st.sampled_from(["2025-01-06 10:00:00", "02/03/2025", "13/02/2025", "2025-02-30", "2025-01-31T23:59:59",
                        "03.04.2025", None, "junk"])
QTY = st.sampled_from(["1", "2.0", "0", "-1", None, "1.5", "abc"])
PRICE = st.sampled_from(["10", "0.335", None, "-5", "1e1"])

customer_rows = st.lists(st.tuples(ID, st.sampled_from(["Ann", " Bo "]), EMAIL, PHONE,
                                   st.sampled_from(["Omsk", None]), DATE), min_size=1, max_size=12)
order_rows = st.lists(st.tuples(ID, ID, st.sampled_from(["10", "11", None]), QTY, PRICE,
                                st.sampled_from(["RUB", None]), st.sampled_from(["completed", None]), TIME),
                      min_size=1, max_size=12)
event_rows = st.lists(st.tuples(ID, ID, st.sampled_from(["10", None]), st.sampled_from(["view", "VIEW"]),
                                st.sampled_from(["2025-01-06 09:00:00", "broken", None, "2025-03-09 09:00:00"])),
                      min_size=0, max_size=8)


def frame(spark, source, rows):
    cols = cleaning.RAW_COLUMNS[source]
    fields = [T.StructField("rec_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in cols]
    fields.append(T.StructField("src_file", T.StringType()))
    data = [(i, *r, "f") for i, r in enumerate(rows)]
    return spark.createDataFrame(data, T.StructType(fields)), pd.DataFrame(data, columns=[f.name for f in fields])


def duck_with(tables):
    con = duckdb.connect()
    empty = {"products": cleaning.RAW_COLUMNS["products"], "payments": cleaning.RAW_COLUMNS["payments"]}
    for source, pdf in tables.items():
        con.register(f"_{source}", pdf)
        con.execute(f"CREATE VIEW shop_{source} AS SELECT * FROM _{source}")
    for source, cols in empty.items():
        if source not in tables:
            sel = ", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in cols)
            con.execute(f"CREATE VIEW shop_{source} AS SELECT CAST(NULL AS BIGINT) AS rec_no, {sel}, "
                        f"CAST(NULL AS VARCHAR) AS src_file WHERE false")
    return con


# Each example runs many Spark jobs, so a failing one is reported as found instead of being made smaller.
@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(customer_rows, order_rows, event_rows)
def test_random_loads(spark, customers, orders, events):
    c_df, c_pd = frame(spark, "customers", customers)
    o_df, o_pd = frame(spark, "orders", orders)
    e_df, e_pd = frame(spark, "events", events)
    e_pd["arrived_at"] = pd.Timestamp("2025-05-01")
    con = duck_with({"customers": c_pd, "orders": o_pd, "events": e_pd})

    specs = cleaning.default_specs()
    tagged = {s: cleaning.tag_records(df, specs[s]) for s, df in
              (("customers", c_df), ("orders", o_df), ("events", e_df))}
    for s, df in (("customers", c_df), ("orders", o_df), ("events", e_df)):
        kept = cleaning.clean_records(df, specs[s]).collect()
        via_tags = tagged[s].where("reason_code IS NULL").select("rec_no", *specs[s].output).collect()
        assert not diff(kept, via_tags)

    got = cleaning.reject_log(tagged).collect()
    want = con.execute(sql.REJECT_LOG_SQL).fetchall()
    want = [w for w in want if w[0] in ("customers", "orders", "events")]
    assert not diff(got, want)

    # The fan-out count is defined on a loadable warehouse: unique customer and order keys.
    clean = {s: tagged[s].where("reason_code IS NULL") for s in tagged}
    dim = warehouse.dim_customers(clean["customers"])
    fo = warehouse.fact_orders(clean["orders"])
    fe = warehouse.fact_events(clean["events"])
    if warehouse.key_violations({"dim_customers": dim, "fact_orders": fo}).count():
        return
    fanout = {r.customer_id: r.total_orders for r in reports.top_buyers(dim, fo, fe, k=1000).collect()}
    literal = {}
    for r in dim.join(fo, "customer_id").join(fe.select("customer_id", "event_id"), "customer_id", "left").collect():
        literal[r.customer_id] = literal.get(r.customer_id, 0) + 1
    assert fanout == literal
