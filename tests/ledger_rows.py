"""A small hand-made ledger with known report results.

Every row is invented for the tests.  Planted cases: payment period 25 has
equal bounds (one week); payments 6 and 7 share a case and date with different
statuses (the day counts twice); rate X2009 has no kind of amount; case 18 has
no support form, plan 105 no case, payment 8 no period; payment 5 has a third
status; grant periods 1 and 4 share bounds and support form.
"""

from __future__ import annotations

import datetime as dt

D = dt.date

ROWS = {
    "support_forms": [("SM", "Study aid"), ("SH", "School aid"), ("XX", "Unused form")],
    "cases": [(14, "SM"), (15, "SH"), (16, "SM"), (17, "SM"), (18, "ZZ")],
    "rate_types": [("G", "Grant"), ("L", "Loan")],
    "rates": [("G2009", "G", 600), ("L2009", "L", 1300), ("G2010", "G", 700), ("X2009", "X", 50)],
    "grant_periods": [
        (1, 14, 200904, 200923),
        (2, 14, 201004, 201013),
        (3, 15, 200909, 200912),
        (4, 16, 200904, 200923),
        (5, 18, 200904, 200904),
    ],
    "grant_period_rates": [
        (1, "G2009"), (1, "L2009"), (2, "G2010"), (3, "G2009"), (3, "X2009"), (4, "G2009"), (5, "G2009"),
    ],
    "payment_plans": [(100, 14), (101, 14), (102, 15), (103, 16), (104, 17), (105, 99)],
    "payments": [
        (1, 100, D(2009, 1, 25), "Utbetald"),
        (2, 100, D(2009, 2, 25), "Utbetald"),
        (3, 101, D(2010, 1, 25), "Planerad"),
        (4, 102, D(2009, 2, 25), "Utbetald"),
        (5, 102, D(2009, 3, 25), "Held"),
        (6, 103, D(2009, 1, 25), "Utbetald"),
        (7, 103, D(2009, 1, 25), "Planerad"),
        (8, 104, D(2009, 1, 25), "Planerad"),
        (9, 105, D(2009, 1, 25), "Utbetald"),
    ],
    "payment_periods": [
        (21, 1, 200904, 200907),
        (22, 2, 200908, 200909),
        (23, 2, 200910, 200911),
        (24, 3, 201004, 201007),
        (25, 4, 200909, 200909),
        (26, 5, 200910, 200912),
        (27, 6, 200904, 200907),
        (28, 7, 200908, 200909),
        (29, 9, 200904, 200907),
    ],
    "payment_period_rates": [
        (21, "G2009"), (21, "L2009"), (22, "G2009"), (23, "G2009"), (24, "G2010"), (25, "G2009"),
        (25, "X2009"), (26, "G2009"), (27, "G2009"), (28, "G2009"), (29, "G2009"),
    ],
}


def rows(**changes):
    """The ledger rows with some tables replaced or extended."""
    out = {k: list(v) for k, v in ROWS.items()}
    out.update({k: list(v) for k, v in changes.items()})
    return out
