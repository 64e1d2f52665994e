"""Readers: feed snapshots, zone polygons, weather and stored router answers."""
