"""Fixtures for the corpus tests."""

import pytest

from fallreach.llm import tiles


@pytest.fixture
def tile_places(monkeypatch):
    """Record the number of rows that each tiled comparison sends to its tiles."""
    row_counts = []
    original_in_tiles = tiles._in_tiles

    def in_tiles_spy(members_df, *args):
        row_counts.append(members_df.groupBy().sum("partners").first()[0] or 0)
        return original_in_tiles(members_df, *args)

    monkeypatch.setattr(tiles, "_in_tiles", in_tiles_spy)
    return row_counts
