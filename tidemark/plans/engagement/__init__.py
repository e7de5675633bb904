"""Teaching hours, watch time and view metrics for a catalog of courses and videos."""
