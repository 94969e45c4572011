"""retailstar: a Spark-native retail ETL and star-schema warehouse.

Raw retail sources (customers, orders, products, payments, events) are read
as all-text tables, cleaned by declarative rules that record why each
rejected record was dropped, modelled into a star schema and reported on.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole
job and nothing is pulled through the Spark driver.
"""

__version__ = "0.1.0"
