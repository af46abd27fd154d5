"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through these counts. The conditional probability that `c`
customers occupy `t` tables is proportional to `S(c, t) * weight ** t`, where the generalised Stirling number `S`
sums over all such arrangements (Teh, 2006) and `weight` is the factor that the restaurant and its parent
contribute for each additional table serving the dish.
"""

import numpy as np

MAX_EXACT_CUSTOMERS = 128


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute `log S(c, t)` up to `max_customers` by recurrence: each new customer starts a table or joins one."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0
    for n_customers in range(1, max_customers):
        table_counts = np.arange(1, n_customers + 1)
        log_s[n_customers + 1, table_counts] = log_s[
            n_customers, table_counts
        ] + np.log(n_customers - discount * table_counts)
        log_s[n_customers + 1, 1:] = np.logaddexp(
            log_s[n_customers + 1, 1:], log_s[n_customers, :-1]
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resample the table count of every dish. The cost per dish is bounded regardless of its customer count."""
    table_counts = np.minimum(customers, 1)
    log_s = log_stirling(discount, MAX_EXACT_CUSTOMERS)
    bucket_max = 2
    while bucket_max <= MAX_EXACT_CUSTOMERS:
        dishes = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        logits = log_s[customers[dishes], 1 : bucket_max + 1] + np.outer(
            np.log(weights[dishes] + 1e-300), np.arange(bucket_max)
        )
        table_counts[dishes] = 1 + (logits + rng.gumbel(size=logits.shape)).argmax(
            axis=1
        )
        bucket_max *= 2
    use_approx = customers > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = 1 + _sample_additional_tables(
        customers[use_approx] - 1, weights[use_approx], discount, rng
    )
    return table_counts


def _sample_additional_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample approximate table counts for dishes with many customers.

    Draws from a binomial whose mean and variance match the saddle-point approximation of `S`. The numbers of tables
    of each size are independent Poisson variables, exponentially tilted by `z` so that the expected customer total
    equals `customers`, and then conditioned on that total.
    """
    low = np.full(len(customers), -200.0)
    high = np.zeros(len(customers))
    for _ in range(50):
        log_one_minus_z = (low + high) / 2
        exceeds_target = (
            weights
            * -np.expm1(log_one_minus_z)
            * np.exp((discount - 1) * log_one_minus_z)
            > customers
        )
        low = np.where(exceeds_target, log_one_minus_z, low)
        high = np.where(exceeds_target, high, log_one_minus_z)
    mean = weights / discount * -np.expm1(discount * low)
    success_prob = np.clip(
        customers / (1 + (1 - discount) * np.expm1(-low)) / (mean + 1e-12), 1e-6, 1
    )
    n_trials = np.maximum(np.rint(mean / success_prob), np.floor(mean) + 1).astype(
        np.int64
    )
    return np.minimum(rng.binomial(n_trials, mean / n_trials), customers)
