"""The nearest-neighbour vote on made-up articles and advertising, both in ordinary prose."""

import random

import numpy as np

from carelake.llm import quality

ARTICLE = "river council history measured winter species museum harbour letters bridge theory village weather research century stone".split()
ADVERT = "buy discount offer order shipping deal click subscribe bonus price guarantee exclusive limited today cheap save".split()
COMMON = "the of and in was with that for it on from by as were this after".split()


def text(pick, topic):
    sentences = (" ".join(pick.choices(topic, k=5) + pick.choices(COMMON, k=6)).capitalize() + "." for _ in range(12))
    return " ".join(sentences)


def test_advertising_in_prose_scores_lower_than_articles():
    pick = random.Random(12)
    labels = np.array([i % 2 for i in range(400)], np.float32)
    known = np.stack([quality.describe(text(pick, ARTICLE if label else ADVERT)) for label in labels])
    model = quality.fit(known, labels)
    new = np.stack([quality.describe(text(pick, topic)) for topic in [ARTICLE] * 50 + [ADVERT] * 50])
    scores = model.score(new)
    assert scores[:50].min() > 0.9 > 0.1 > scores[50:].max()

    # The same vote with every similarity written out.
    for terms, score in zip(new[::10], scores[::10]):
        latent = (terms - model.centre) @ model.directions
        cosines = sorted(((float(latent @ v / np.linalg.norm(latent)), label) for v, label in zip(model.vectors, labels)), reverse=True)
        nearest = cosines[: quality.NEIGHBOURS]
        assert abs(score - sum(c * label for c, label in nearest) / sum(c for c, _ in nearest)) < 1e-4


def test_the_latent_space_keeps_what_a_full_decomposition_would():
    rows = np.random.default_rng(1).standard_normal((300, 8)) @ np.random.default_rng(2).standard_normal((8, 120)).astype(np.float32)
    directions = quality.leading_directions(rows.astype(np.float32), 8)
    assert np.allclose(directions.T @ directions, np.eye(8), atol=1e-3)
    assert np.linalg.norm(rows - rows @ directions @ directions.T) < 1e-2 * np.linalg.norm(rows)
