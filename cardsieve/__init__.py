"""cardsieve: screen payment-card transactions against a watchlist of compromised cards, on Spark.

Transactions are labelled with a card vendor from the card-number prefix, unrecognised cards
are dropped, and the rest are matched against the watchlist of compromised (card, IP) pairs.
The matches are counted overall, by state and by vendor, masked and exported as CSV, JSON Lines
and Parquet. Every step is a DataFrame transformation built from native Spark expressions.
"""

__version__ = "0.1.0"
