"""Entity resolution: match records that refer to the same business or place."""

from firmledger.matching.addresses import (
    location_from_address,
    mass_registration_addresses,
)
from firmledger.matching.identity import org_identity_clusters, successor_chains
from firmledger.matching.names import region_spellings, similar_org_names
from firmledger.matching.resolution import org_entity_resolution

__all__ = [
    "location_from_address",
    "mass_registration_addresses",
    "org_entity_resolution",
    "org_identity_clusters",
    "region_spellings",
    "similar_org_names",
    "successor_chains",
]
