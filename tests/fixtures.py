"""A small hand-built load that fires every cleaning rule.

All names, emails and phones are made up for the tests. Rows are given in
file order; an empty field is NULL. Expected outcomes were worked out by
hand from the cleaning rules.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = '''customer_id,full_name,email,phone,city,created_at
1,"  Анна Тест ","  A@Example.COM ",+7 900 111 22 33,Москва,2024-01-05
2,Boris Test,b@example.com,UNKNOWN,Kazan,2024-02-10
3,Null Mail One,,8 (900) 222-33-44,Omsk,2025-99-99
4,Null Mail Two,N/A,,Omsk,2024-03-01
5,Same Mail,a@example.com,,Tver,2024-03-02
,No Id,e@example.com,,Tver,2024-03-03
6,No Orders,e@example.com,+7,Tula,2024-04-01
7,Padded Token,g@example.com," UNKNOWN ",Tula,2024-05-01
2,Boris Again,b@example.com,,Kazan,2024-02-10
'''

ORDERS = '''order_id,customer_id,product_id,quantity,unit_price,currency,status,order_timestamp
100,1,10,2,100.50,RUB,completed,2025-01-06 10:00:00
101,1.0,11,1,20,USD,cancelled,2025-01-31T23:59:59
102,2,10,3,0.335,RUB,completed,02/03/2025
103,2,999,1,50,RUB,completed,2025-02-03
104,4,10,1,7,RUB,completed,13/02/2025
105,,10,0,1,RUB,completed,2025-99-99
106,,10,1,1,RUB,completed,2025-02-04 00:00:00
107,1,10,0,1,RUB,completed,2025-02-04 00:00:00
108,1,10,,1,RUB,completed,2025-02-04 00:00:00
109,7,12,1,,RUB,completed,2025-03-02 08:00:00
100,2,11,9,9,RUB,completed,2025-01-06 10:00:00
107,1,11,1,5,RUB,completed,2025-02-03 12:00:00
'''

PRODUCTS = '''product_id,product_name,category,price,currency,is_active
10," Guitar "," Strings ",100.50,RUB,1
11,Drum,Percussion,20,USD,0
12,Flute,Wind,30,RUB,ЛОЖЬ
13,Free,Wind,0,RUB,1
14,No Price,Wind,,RUB,1
15,No Flag,Wind,5,RUB,
10,Guitar Copy,Strings,999,RUB,1
'''

PAYMENTS = '''payment_id,order_id,amount,currency,payment_method,payment_timestamp
200,100,201.00,RUB,card,2025-01-07 09:00:00
201,101,error_amount,USD,card,2025-02-01 09:00:00
202,102,-5,RUB,cash,2025-02-03 09:00:00
203,103,50,RUB,,2025-99-99
204,888,1e1,RUB,cash,2025-02-05
205,104,,RUB,cash,2025-02-13 09:00:00
200,100,999,RUB,card,2025-01-08 09:00:00
'''

EVENTS = '''event_id,customer_id,product_id,event_type,event_timestamp
300,1,10,view,2025-01-06 09:00:00
301,1,10,click,2025-03-09 09:00:00
302,999999,10,view,2025-01-06 09:30:00
303,,10,view,2025-01-06 09:40:00
BAD_ID,,,view,broken-date
300,2,11,view,2025-04-01 09:00:00
'''

TEXTS = {"customers": CUSTOMERS, "orders": ORDERS, "products": PRODUCTS, "payments": PAYMENTS,
         "events": EVENTS}
FILES = {"customers": "customers_0.csv", "orders": "orders_0.json", "products": "products_0.xlsx",
         "payments": "payments_0.csv", "events": "events_0.xml"}


def parse(text: str) -> tuple[list[str], list[list[str | None]]]:
    rows = list(csv.reader(io.StringIO(text)))
    return rows[0], [[v if v != "" else None for v in r] for r in rows[1:]]


def source_frames(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixture as landed tables: rec_no, the text columns, src_file (and arrived_at)."""
    out = {}
    for name, text in TEXTS.items():
        header, rows = parse(text)
        fields = [T.StructField("rec_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in header]
        fields.append(T.StructField("src_file", T.StringType()))
        data = [[i, *r, FILES[name]] for i, r in enumerate(rows)]
        if name == "events":
            fields.append(T.StructField("arrived_at", T.TimestampNTZType()))
            data = [d + [dt.datetime(2025, 5, 1) + dt.timedelta(minutes=i)] for i, d in enumerate(data)]
        out[name] = spark.createDataFrame(data, T.StructType(fields))
    return out
