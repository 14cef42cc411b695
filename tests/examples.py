"""A small set of synthetic posts whose expected reports and scores can be computed by hand."""

from moodtide.options import Scope
from tests.support import make_post

SCOPE = Scope("en", 1000, 3500)

POSTS = [
    make_post(1, "Spark is great", 1000, 1),
    make_post(2, "I love #spark!", 2000, 1),
    make_post(3, "sparkling water", 2001, -1),
    make_post(4, "spark", 3000, 0),
    make_post(5, "spark, spark and more spark", 3500, 0),
    make_post(6, "spark is late", 3501, 1),
    make_post(7, "spark is early", 999, 1),
    make_post(8, "spark es genial", 1500, 1, "es"),
    make_post(9, "spark unscored", 1500, None),
    make_post(10, None, 1500, 1),
    make_post(11, "spark no time", None, 1),
    make_post(12, "spark no language", 1500, 1, None),
    make_post(13, "New York is cold", 1500, -1),
    make_post(14, "a new phone", 2500, 1),
]

WATCHLIST = ("Spark", "#spark", "new", "New York", "absent", "!!!", None)
