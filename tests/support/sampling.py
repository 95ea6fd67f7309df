"""Vectorised point-in-polygon and distance checks for sample points."""

import numpy as np

from tests.support.city import is_valid_height
from tests.support.rows import box


def contains_point(shape, x, y):
    inside = np.zeros(len(x), bool)
    for (x1, y1), (x2, y2) in shape.edges:
        if y1 != y2:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
            )
    return inside


def within(shape, x, y, radius):
    in_range = contains_point(shape, x, y)
    points = x + 1j * y
    for a, b in ((complex(*a), complex(*b)) for a, b in shape.edges):
        fraction = ((points - a) / (b - a)).real.clip(0, 1) if a != b else 0
        in_range |= np.abs(points - a - (b - a) * fraction) <= radius + 1e-9
    return in_range


def buildings_in_reach(buildings, x, y, needs_height=False):
    in_reach = np.zeros(len(x), bool)
    for building in buildings.near(
        box(x.min(), y.min(), x.max(), y.max()), buildings.reaches
    ):
        if is_valid_height(building.height) or not needs_height:
            radius = building.height if is_valid_height(building.height) else 0
            west, south, east, north = building.shape.box
            candidate_mask = (
                ~in_reach
                & (x >= west - radius)
                & (x <= east + radius)
                & (y >= south - radius)
                & (y <= north + radius)
            )
            in_reach[candidate_mask] = within(
                building.shape, x[candidate_mask], y[candidate_mask], radius
            )
    return in_reach
