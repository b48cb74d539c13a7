"""Select the matches to fetch by matching team configurations against league fixture lists."""
