"""Three statistical tests of whether a string was drawn uniformly at random from its alphabet."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Letters in descending order of frequency in English text.
_COMMON_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"

_SYMBOLS_PER_CELL = 4


def infer_encoding(token: str) -> str | None:
    """Return the smallest of the ``ENCODINGS`` whose alphabet covers ``token``, or None."""
    chars = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if chars.issubset(alphabet)), None
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Run the three tests and combine their p-values using Fisher's method.

    The result is close to uniform for random strings, and near 0 for words, counters and repeats.
    """
    alphabet = ENCODINGS[encoding]
    symbols = _to_symbol_indices(token, alphabet)
    # Frequency order skews English words towards the first bin, detectable even in short tokens.
    ranking = dict.fromkeys(_COMMON_LETTERS + _COMMON_LETTERS.upper() + alphabet)
    ranked_alphabet = "".join(symbol for symbol in ranking if symbol in alphabet)
    is_mixed_case = "a" in alphabet and "A" in alphabet
    class_mask = np.array(
        [s.islower() if is_mixed_case else s.isdigit() for s in alphabet]
    )
    p_values = (
        uniformity_test(_to_symbol_indices(token, ranked_alphabet), len(alphabet)),
        runs_test(class_mask[symbols], class_mask.mean()),
        serial_correlation_test(symbols, len(alphabet)),
    )
    return _chi_squared_p_value(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def uniformity_test(symbols: np.ndarray, base: int) -> float:
    """Return Pearson's chi-squared p-value, binning adjacent symbol values for short strings."""
    n_bins = min(max(len(symbols) // _SYMBOLS_PER_CELL, 2), base)
    symbol_to_bin = np.arange(base) * n_bins // base
    expected = np.bincount(symbol_to_bin) * len(symbols) / base
    observed = np.bincount(symbol_to_bin[symbols], minlength=n_bins)
    return _chi_squared_p_value(
        ((observed - expected) ** 2 / expected).sum(), n_bins - 1
    )


def runs_test(flags: np.ndarray, p_true: float) -> float:
    """Return the runs test p-value for ``flags``, assuming each is true with probability ``p_true``."""
    n_pairs = len(flags) - 1
    p_change = 2 * p_true * (1 - p_true)
    variance = n_pairs * p_change * (1 - p_change) + (n_pairs - 1) * p_change * (
        1 - 2 * p_change
    )
    n_changes = np.count_nonzero(flags[1:] != flags[:-1])
    return _normal_two_sided_p_value(
        (n_changes - n_pairs * p_change) / math.sqrt(variance)
    )


def serial_correlation_test(symbols: np.ndarray, base: int) -> float:
    """Return the p-value for the null hypothesis of zero lag-1 autocorrelation."""
    z_scores = (symbols - (base - 1) / 2) / math.sqrt((base * base - 1) / 12)
    return _normal_two_sided_p_value(
        z_scores[1:] @ z_scores[:-1] / math.sqrt(len(symbols) - 1)
    )


def _to_symbol_indices(token: str, alphabet: str) -> np.ndarray:
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    return np.frombuffer(token.encode().translate(translation_table), np.uint8).astype(
        np.int64
    )


def _normal_two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_p_value(statistic: float, dof: int) -> float:
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = np.arange(dof / 2 - 1, -0.25, -1)
    series = sum(
        math.exp(k * math.log(half_stat) - half_stat - math.lgamma(k + 1))
        for k in powers
    )
    return min(series + math.erfc(math.sqrt(half_stat)) * (dof % 2), 1.0)
