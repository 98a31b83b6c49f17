"""Storage layer for warehouse tables and the cluster's scratch space."""
