"""Standard normal distribution functions for NumPy arrays, numerically stable in the tails."""

import math

import numpy as np

# Beyond this many standard deviations, erfc is close to underflow and its asymptotic series is accurate enough.
_TAIL_THRESHOLD = 35.0


def log_density(z: np.ndarray) -> np.ndarray:
    """Return the log probability density at ``z``."""
    return -0.5 * (z**2 + math.log(2 * math.pi))


def cdf(z: np.ndarray) -> np.ndarray:
    """Evaluate the cumulative distribution function at ``z``."""
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-z / math.sqrt(2))


def log_cdf(z: np.ndarray) -> np.ndarray:
    """Return the log CDF at ``z``, accurate even where ``cdf`` underflows."""
    tail_z = np.minimum(z, -_TAIL_THRESHOLD)
    asymptotic = (
        log_density(tail_z)
        - np.log(-tail_z)
        + np.log1p(-(tail_z**-2) + 3 * tail_z**-4 - 15 * tail_z**-6)
    )
    return np.where(
        z < -_TAIL_THRESHOLD, asymptotic, np.log(cdf(np.maximum(z, -_TAIL_THRESHOLD)))
    )


def log_mass(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the log probability between two bounds, either of which may be infinite."""
    in_upper_tail = low > 0
    low, high = np.where(in_upper_tail, -high, low), np.where(in_upper_tail, -low, high)
    log_cdf_high = log_cdf(high)
    return log_cdf_high + np.log(-np.expm1(log_cdf(low) - log_cdf_high))
