"""Statistical models: grouped fits per gauge or station, and network-wide models trained with MLlib."""
