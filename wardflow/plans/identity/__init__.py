"""Patient master identities: resolution, run reports, and duplicate and conflict detection."""
