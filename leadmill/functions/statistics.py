"""SQL expressions for p-values, loss functions and binning, evaluated in the JVM."""

from __future__ import annotations

# P-values below this threshold are reported as zero.
MIN_P_VALUE = 1e-12

# Likelihoods are clipped to this lower bound before taking the logarithm.
MIN_LIKELIHOOD = 1e-15


def _zero_small_p_value(p_value: str) -> str:
    # Bind the p-value to a lambda variable via a one-element array so that it is evaluated only once.
    return f"transform(array({p_value}), p -> IF(p < {MIN_P_VALUE}, 0D, p))[0]"


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Compute the chi-square upper-tail probability using the Commons Math library bundled with Spark."""
    p_value = (
        "double(try_reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
        f"({degrees_of_freedom}) / 2D, ({statistic}) / 2D))"
    )
    return f"CASE WHEN ({statistic}) = 0 THEN 1D WHEN ({statistic}) > 0 THEN {_zero_small_p_value(p_value)} END"


def normal_two_sided_p_value(z_score: str) -> str:
    """Compute the two-sided p-value of a z-score under the standard normal distribution."""
    return chi_square_tail(f"pow({z_score}, 2)", "1")


def kolmogorov_smirnov_p_value(
    statistic: str, first_count: str, second_count: str
) -> str:
    """Compute the asymptotic p-value of the two-sample Kolmogorov-Smirnov statistic.

    For exponents below 0.02, the p-value is 1 to more than fifty digits. Otherwise, fifty terms
    of the alternating series are enough for double precision.
    """
    exponent = f"(2 * pow({statistic}, 2) * {first_count} * {second_count} / ({first_count} + {second_count}))"
    series = (
        "aggregate(sequence(50, 1, -1), 0D, "
        f"(total, k) -> total + IF(k % 2 = 1, 2, -2) * exp(-k * k * {exponent}))"
    )
    p_value = _zero_small_p_value(f"least({series}, 1D)")
    return f"CASE WHEN {statistic} IS NULL THEN NULL WHEN {exponent} < 0.02D THEN 1D ELSE {p_value} END"


def logistic(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"1 / (1 + exp(-({margin})))"


def likelihood(label: str, probability: str) -> str:
    """Return the predicted probability of the true label."""
    return f"IF({label} = 1, {probability}, 1 - {probability})"


def log_loss(label: str, probability: str) -> str:
    """Compute the per-row negative log-likelihood, clipped to stay finite when the likelihood is zero."""
    return f"-ln(greatest({likelihood(label, probability)}, {MIN_LIKELIHOOD}))"


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Return a value's zero-based equal-width bin index. The maximum value falls in the last bin."""
    bin_index = f"floor(({num_bins} * ({value} - {low})) / ({high} - {low}))"
    return f"IF({high} = {low}, 0, int(least({num_bins - 1}, {bin_index})))"
