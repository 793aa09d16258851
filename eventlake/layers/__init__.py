"""Pipeline layers: publishing, bronze messages, silver events, and gold aggregates and history."""
