"""DataFrame -> DataFrame operators: call features, rail mobility, security analytics and table maintenance."""
