"""Lead and deal progression analyses beyond the governed marts."""
