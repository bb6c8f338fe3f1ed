"""Pseudonyms are never made with a secret that others know."""

import os
import subprocess
import sys

SHOW = "from fixturehouse.llm.queries import SECRET; print(SECRET)"


def test_each_process_has_a_secret_of_its_own():
    env = {k: v for k, v in os.environ.items() if k != "PSEUDONYM_SECRET"}
    first, second, given = (subprocess.run([sys.executable, "-c", SHOW], env=e, capture_output=True, text=True, check=True).stdout.strip()
                            for e in (env, env, env | {"PSEUDONYM_SECRET": "made up for the test"}))
    assert first != second and len(first) == 64 and given == "made up for the test"
