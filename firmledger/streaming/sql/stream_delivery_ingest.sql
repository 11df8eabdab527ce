FROM ${register_snapshots}
