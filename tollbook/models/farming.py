"""Score contracts for fee farming: usage generated by their own accounts to collect rewards.

Scoring is unsupervised and combines two signals, each between 0 and 1:

* ``isolation``: most of the senders' transactions call no widely used contract. Real users often
  transfer a common token or call an exchange; a few such calls as a disguise have little effect.
* ``repetition``: the same few senders call the contract repeatedly.

Either signal alone is benign (a new collectible, a busy keeper bot), so the score is their
geometric mean. It ranks contracts for manual review and is not proof of farming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    zeroifnull,
)

from tollbook.functions.amounts import wei_to_eth
from tollbook.functions.hex_text import unpack_hex_columns
from tollbook.operators.attribution import total_fee
from tollbook.plans.rewards import REWARD_RATE
from tollbook.skew import join_skewed
from tollbook.sources.scratch import materialize, materialize_with_metric

REVIEW_THRESHOLD = 0.4
# Pseudocount of first-time senders added to every contract, so a few calls cannot score highly.
SCORE_SMOOTHING = 3


def compute_farming_scores(
    visits: DataFrame, contract_fees: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each used contract's signals, ``farming_score``, ``needs_review`` and reward at stake."""
    visits = materialize(visits.select("tx_hash", "contract", "user"))
    tx_counts = visits.groupBy("contract", "user").agg(count("*").alias("sent"))
    user_counts = tx_counts.groupBy("contract").agg(count("*").alias("audience"))
    user_counts, max_users = materialize_with_metric(user_counts, F.max("audience"))
    tx_isolation = 1 - zeroifnull(
        try_divide(log(F.max("audience")), log(lit(max_users)))
    )
    user_isolation = (
        join_skewed(visits, user_counts, ["contract"])
        .groupBy("user", "tx_hash")
        .agg(tx_isolation.alias("seclusion"))
        .groupBy("user")
        .agg(avg("seclusion").alias("seclusion"))
    )

    n_users = count("*")
    n_transactions = F.sum("sent")
    signals = (
        join_skewed(tx_counts, user_isolation, ["user"])
        .groupBy("contract")
        .agg(
            n_users.alias("n_users"),
            n_transactions.alias("n_transactions"),
            (F.sum(col("seclusion") * col("sent")) / n_transactions).alias("isolation"),
            ((n_transactions - n_users) / (n_transactions + SCORE_SMOOTHING)).alias(
                "repetition"
            ),
        )
    )
    score = sqrt(col("isolation") * col("repetition"))
    reward_at_stake = greatest(wei_to_eth(total_fee()) * REWARD_RATE, lit(0.0))
    return (
        unpack_hex_columns(signals)
        .join(contract_fees, "contract", "left")
        .select(
            *signals.columns,
            score.alias("farming_score"),
            (score >= threshold).alias("needs_review"),
            reward_at_stake.alias("reward_at_stake_eth"),
        )
    )
