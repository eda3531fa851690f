"""Analytics beyond the dashboard: history, exposure, networks, entity resolution and estimates."""
