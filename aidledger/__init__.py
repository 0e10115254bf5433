"""aidledger: Spark jobs over a student-aid grant and payment ledger.

Cases are granted periods at per-week rates and are paid through payment
plans whose payments cover paid periods at rates.  Every amount in the ledger
is the same measure, the inclusive length of a period times its weekly rate.
The package prices those lines with DataFrame joins and reports them per case,
per period and per pay date, as flat tables, nested rows or XML documents.

Subpackages:

* ``functions`` - column expressions (period length, line amount, rate year,
  XML building and parsing).
* ``sources`` - reading the ledger tables (Parquet, SQLite, XML) and SQL text.
* ``operators`` - composable DataFrame steps: priced lines, sums, orderings,
  nesting and flattening.
* ``plans`` - the reports and analyses, as jobs over a folder of tables.
* ``streaming`` - incremental versions of the reports with upserted output.
"""

from aidledger.model import Ledger, SCHEMAS, TABLES

__all__ = ["Ledger", "SCHEMAS", "TABLES"]
