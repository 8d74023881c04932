"""Object addresses, entry names and UTC text; all rows are made up for the tests."""

import pytest
from curata.sources.store import uri_to_path


@pytest.mark.parametrize("uri", ["s3a://../secret.txt", "s3a:///etc/hostname", "s3a://bucket//k", "s3a://bucket/../k", "s3a://bucket/k/"])
def test_only_exact_addresses_resolve(uri):
    with pytest.raises(FileNotFoundError):
        uri_to_path("/store", uri)


def test_exact_address_resolves():
    assert uri_to_path("/store", "s3a://bucket/a b/k.png") == "/store/bucket/a b/k.png"
