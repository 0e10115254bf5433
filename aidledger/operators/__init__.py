"""Composable DataFrame steps over the ledger."""
