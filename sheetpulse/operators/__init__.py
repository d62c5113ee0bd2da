"""DataFrame operators: grids, change detection, replay, revisions, countries."""
