"""Reference logistic regression fitted with Newton's method on a dense feature matrix."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np

NUMERIC_COLUMNS = ("days_campaign", "hours_prepa", "goal")
CATEGORICAL_COLUMNS = {"country2": "country_indexed", "currency2": "currency_indexed"}


def tokenize(text):
    return re.findall("[a-z0-9_]+", (text or "").lower())


def weighted_f1(labels, predictions):
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    total = 0.0
    for label in (0, 1):
        true = labels == label
        predicted = predictions == label
        total += (
            true.sum()
            * 2
            * (true & predicted).sum()
            / max(true.sum() + predicted.sum(), 1)
        )
    return total / len(labels)


def assert_matches_best_model(predictions, campaigns, stop_words=()):
    """Assert that the predictions match a model refitted with the best hyperparameters.

    Expects one prediction per campaign, in the same order as ``campaigns``.
    """

    def get_split(*splits):
        return [
            row for row, result in zip(campaigns, predictions) if result.split in splits
        ]

    ((reg_param, min_df, test_f1),) = {row[-3:] for row in predictions}
    scores = {
        params: ReferenceModel(get_split("fit"), *params, stop_words).f1(
            get_split("validation")
        )
        for params in product((1e-8, 1e-6, 1e-4, 1e-2), (55, 75, 85, 95))
    }
    assert scores[reg_param, min_df] >= max(scores.values()) - 0.002, scores

    best_model = ReferenceModel(
        get_split("fit", "validation"), reg_param, min_df, stop_words
    )
    errors = best_model.probabilities(campaigns) - [
        row.probability for row in predictions
    ]
    assert np.abs(errors).mean() < 0.001
    assert all(row.prediction == (row.probability > 0.3) for row in predictions)
    assert [row.final_status for row in predictions] == [
        row.final_status for row in campaigns
    ]
    test_pairs = [
        (row.final_status, row.prediction) for row in predictions if row.split == "test"
    ]
    assert math.isclose(test_f1, weighted_f1(*zip(*test_pairs)))


class ReferenceModel:
    def __init__(self, rows, reg_param=0.01, min_df=55, stop_words=()):
        self.rows, self.reg_param = rows, reg_param
        doc_freqs = Counter(term for row in rows for term in set(tokenize(row["text"])))
        self.idf = {
            term: math.log((len(rows) + 1) / (doc_freq + 1))
            for term, doc_freq in doc_freqs.items()
            if doc_freq >= min_df and term not in stop_words
        }
        self.codes = {
            column: self._rank(row[column] for row in rows)
            for column in CATEGORICAL_COLUMNS
        }
        self.names = [
            *(f"term:{term}" for term in self.idf),
            *NUMERIC_COLUMNS,
            *CATEGORICAL_COLUMNS.values(),
        ]
        matrix = self.matrix(rows)
        self.spread = np.where(
            np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), 0
        )
        self.coefficients = self._solve(matrix)

    def matrix(self, rows):
        vocabulary = {term: index for index, term in enumerate(self.idf)}
        matrix = np.zeros((len(rows), len(self.names)))
        for vector, row in zip(matrix, rows):
            for term in tokenize(row["text"]):
                if term in vocabulary:
                    vector[vocabulary[term]] += self.idf[term]
            numeric_values = [
                -1 if row[n] is None or math.isnan(row[n]) else row[n]
                for n in NUMERIC_COLUMNS
            ]
            codes = [
                codes.get(row[column], len(codes))
                for column, codes in self.codes.items()
            ]
            vector[len(vocabulary) :] = numeric_values + codes
        return matrix

    def margins(self, rows, coefficients=None):
        coefs = coefficients or self.coefficients
        return (
            self.matrix(rows) @ [coefs[name] for name in self.names]
            + coefs["intercept"]
        )

    def probabilities(self, rows):
        return np.exp(-np.logaddexp(0, -self.margins(rows)))

    def log_loss(self, rows, coefficients=None):
        signs = np.array([1 - 2 * row["final_status"] for row in rows])
        return np.logaddexp(0, signs * self.margins(rows, coefficients)).mean()

    def f1(self, rows):
        return weighted_f1(
            [row["final_status"] for row in rows], self.probabilities(rows) > 0.3
        )

    def objective(self, coefficients=None):
        coefs = coefficients or self.coefficients
        standardised = self.spread * [coefs[name] for name in self.names]
        return (
            self.log_loss(self.rows, coefs)
            + self.reg_param / 2 * (standardised**2).sum()
        )

    def assert_scores(self, scores, live_campaigns):
        """Assert that each distinct live campaign has exactly one score, matching this model.

        Campaigns with infinite ``hours_prepa`` must have a null probability and prediction.
        """
        campaigns = {row.row_id: row for row in live_campaigns}
        assert sorted(score.row_id for score in scores) == sorted(campaigns)
        for score in scores:
            campaign = campaigns[score.row_id]
            assert score.project_id == campaign.project_id
            if math.isinf(campaign.hours_prepa or 0):
                assert score.probability is None and score.prediction is None, score
            else:
                (expected,) = self.probabilities([campaign])
                assert math.isclose(
                    score.probability, expected, rel_tol=0.001, abs_tol=1e-12
                ), score
                assert score.prediction == (score.probability > 0.3), score

    def _solve(self, matrix):
        mean = matrix.mean(axis=0)
        scale = 1 / np.where(self.spread > 0, self.spread, np.inf)
        design = np.column_stack([(matrix - mean) * scale, np.ones(len(matrix))])
        labels = np.array([row["final_status"] for row in self.rows])
        penalty = np.append(np.full(len(self.names), self.reg_param), 0)

        def objective(weights):
            losses = np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
            return losses.mean() + penalty @ weights**2 / 2

        weights = np.zeros(len(penalty))
        for _ in range(100):
            probs = np.exp(-np.logaddexp(0, -design @ weights))
            gradient = design.T @ (probs - labels) / len(labels) + penalty * weights
            hessian = (design.T * (probs * (1 - probs))) @ design / len(
                labels
            ) + np.diag(penalty)
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-15:
                break
            while objective(weights - step) > objective(weights):
                step /= 2
            weights -= step
        coefs = weights[:-1] * scale
        return {**dict(zip(self.names, coefs)), "intercept": weights[-1] - coefs @ mean}

    @staticmethod
    def _rank(values):
        counts = Counter(value for value in values if value is not None)
        ordered = sorted(counts, key=lambda value: (-counts[value], value))
        return {value: code for code, value in enumerate(ordered)}
