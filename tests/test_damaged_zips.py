"""Archives with random damage become rows, whatever the zip reader raises."""

import io
import random
import zipfile

import pytest

from boundqa.functions.shapefile import read_zip


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_random_damage_never_raises(method):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", method) as archive:
        for name in ("a.shp", "a.dbf"):
            archive.writestr(name, bytes(range(256)) * 4)
    rng = random.Random(method)
    for _ in range(1500):
        # Bytes are changed on purpose, to see what the reader makes of them.
        damaged = bytearray(packed.getvalue())
        for _ in range(rng.randint(1, 4)):
            damaged[rng.randrange(len(damaged))] = rng.randrange(256)
        error, members, _ = read_zip(bytes(damaged))
        assert error in (None, "not_zip", "corrupt") and (members or error is None)
