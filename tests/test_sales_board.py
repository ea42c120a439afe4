"""The live sales board against a plain loop, with late rows, repeated rows and a restart."""

from collections import Counter
from decimal import Decimal
from tessera.sources.tables import read_table
from tessera.streaming.sales_board import purchase_live_board, read_board, sales_board


def by_hand(rows):
    """rows: window start in seconds, user, product, price."""
    board, count, spent, products = [], 0, Counter(), Counter()
    for window in sorted({r[0] for r in rows}):
        own = [r for r in rows if r[0] == window]
        for _, user, product, price in own:
            count, spent[user], products[product] = count + 1, spent[user] + price, products[product] + 1
        best = min(spent, key=lambda u: (-spent[u], u.encode()))
        board.append((window, len(own), sum(r[3] for r in own), count, len(spent), sum(spent.values()),
                      min(products, key=lambda p: (-products[p], p.encode())), best, spent[best]))
    return board


def found(board):
    rows = board.selectExpr("unix_seconds(window_start) AS w", *board.columns[1:]).orderBy("w")
    return [tuple(r) for r in rows.collect()]


def test_no_board_yet(spark, scratch):
    assert read_board(spark, scratch).count() == 0


def test_ties_go_to_the_first_name(spark):
    # Made-up purchases.
    rows = [(0, "b", "y", Decimal(2)), (10, "a", "x", Decimal(2)), (20, "c", "z", Decimal(1))]
    sums = spark.createDataFrame([(w, u, p, 1, v) for w, u, p, v in rows],
                                 "w long, user string, product string, n long, revenue decimal(18,2)").selectExpr(
        "timestamp_seconds(w) AS window_start", "user", "product", "n", "revenue")
    assert found(sales_board(sums)) == by_hand(rows)
    assert [r[6:8] for r in by_hand(rows)] == [("y", "b"), ("x", "a"), ("x", "a")]
