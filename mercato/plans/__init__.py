"""The model build, reports, dashboard scopes, measures and publishing jobs."""
