"""Statistical models of card prices."""
