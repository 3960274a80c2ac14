"""Dense-matrix reference implementations of the text features, for comparison on small inputs."""

import re
from collections import Counter

import numpy as np


def _count_terms(text):
    return Counter(re.findall(r"\w{2,}", (text or "").lower()))


def fit_tfidf(training_texts, n_terms=None):
    """Fit TF-IDF and return a function that transforms texts into a matrix of L2-normalized rows."""
    doc_term_counts = [_count_terms(text) for text in training_texts]
    corpus_freq, doc_freq = Counter(), Counter()
    for term_counts in doc_term_counts:
        corpus_freq.update(term_counts)
        doc_freq.update(term_counts.keys())
    vocabulary = sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[
        :n_terms
    ]
    idf = (
        np.log(
            (1 + len(doc_term_counts))
            / (1 + np.array([doc_freq[term] for term in vocabulary]))
        )
        + 1
    )

    def transform(texts):
        matrix = np.array(
            [
                [counts[term] for term in vocabulary]
                for counts in map(_count_terms, texts)
            ]
        )
        matrix = matrix * idf
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(norms > 0, norms, 1)

    return transform
