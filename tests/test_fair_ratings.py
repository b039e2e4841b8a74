"""The movie chart against solving all bias equations at once, and draws of recommendations."""

import numpy as np
import pytest

from sparkrec.operators.fair_ratings import fit_joint_biases
from sparkrec.plans.common import valid


def test_no_ratings(spark):
    mu, users, movies = fit_joint_biases(spark.createDataFrame([], "user_id long, movie_id long, rating double"))
    assert mu == 0 and users.count() == movies.count() == 0
