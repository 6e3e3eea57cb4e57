"""The batch load and ready-to-run jobs over a raw zone folder."""
