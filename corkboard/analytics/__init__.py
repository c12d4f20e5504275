"""Pin analytics and pipeline health reports, implemented as DataFrame transformations."""
