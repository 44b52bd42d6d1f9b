"""The ten standard warehouse reports."""
